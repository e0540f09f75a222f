"""The firm's client directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLIENT_FLAG = "1"


def client_directory(parties: DataFrame, clients: DataFrame) -> DataFrame:
    """(code, name) of every party flagged as a client (``is_client`` '1')
    that also has a client record; a party with several client records is
    listed once."""
    return (
        parties.filter(F.col("is_client") == CLIENT_FLAG)
        .join(clients.select("code").distinct(), "code", "left_semi")
        .select("code", "name")
    )
