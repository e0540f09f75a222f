"""Main text of web pages by consensus of each host's pages.

A page's containers are scored by the text that lies directly in them, less
its links; from the best one the search climbs to the container of the whole
article. Each page votes for that one's generalised path (tags and classes,
without digits); Spark counts the votes of each host. Pages are then read again
and the text under the host's winning path is kept, with what the page's own
article has around it. A page without such a container keeps its own best one.

Hosts also vote on unwanted paths. A container is one if its text mostly
repeats on pages with other articles, as notices do, or if it holds a list of
signed entries beside the article, as readers' comments are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import corpus_table, written

#: A quote opens a value only after "=", and only if it is closed again; any other is an ordinary character.
MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*(?:>|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)"
    r"(?P<rest>(?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*)|=)*)(?:>|\Z)",
    re.S,
)
CLASS = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements whose content is no markup, and those that never have content.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others begin and end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Blocks that hold a line or paragraph and so are no containers.
LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd pre td th tr caption figcaption summary".split())
#: Elements that a new block closes if they are still open.
CLOSED_BY_BLOCK = {"p"}
#: Elements that never hold the text of a page, and those that do only if they are wrapped around it.
HIDDEN = set("button select template svg math object canvas dialog".split()) | RAW
ASIDE = set("nav header footer aside form menu head".split())
#: Names of such elements: whole, or followed by further parts. Names like has-sidebar or comments-open tell of a layout.
SMALL = r"ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|header|footer|sidebar|widget|notice|newsletter|subscribe|share|social|contentinfo|complementary"
#: These can hold more text than the article.
LARGE = r"comments?|commentaires?|kommentare?|comentarios?|feedback|disqus|replies|cookies?|consent|related|popup|modal"
OWNER = r"(?:(?:site|main|primary|secondary|post|entry|article|user|reader|visitor)s?[_-])?"
STATE = r"(?!\S*[_-](?:open|closed|enabled|disabled|on|off)(?:\s|$))"
UNWANTED = re.compile(rf"(?:^|\s){STATE}(?:(?P<large>{OWNER}(?:{LARGE}))|(?!(?:post|entry|article)[_-]header){OWNER}(?:{SMALL}))(?=$|[\s_-])", re.I)
#: What tells who wrote a text or when: elements, and names of classes.
SIGNING = {"time", "address"}
SIGNATURE = re.compile(r"(?:^|[\s_-])(?:author|byline|username|avatar|posted|date)(?=$|[\s_-])", re.I)
#: Signed blocks of at most so many characters begin an entry of a list.
SIGNATURE_CHARACTERS = 100
#: A path is a notice if at least this share of its texts repeats, on so many different pages.
REPEATS, REPEATS_ON = 0.5, 3
LINK = re.compile(r"<(/?)a(?=[\s/>])", re.I)
#: A container belongs to the article if it adds at least this share of text.
ADDS = 0.03
HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def text_blocks(html: str | None) -> list[tuple[str, str, int]]:
    """The wanted blocks of a page, in order: their container's path, their
    text, and how many of its characters are links."""
    return page_blocks(html)[0]


def page_blocks(html: str | None) -> tuple[list[tuple[str, str, int]], set[str]]:
    """The wanted blocks of a page, and the paths with several signed entries."""
    html = html or ""
    signatures: dict[str, list[bool]] = defaultdict(list)  # whether each block of a container is one
    blocks: list[tuple[str, str, int, tuple[int, ...]]] = []
    doubts: list[str] = []  # why each doubtful element may be unwanted
    stack: list[tuple[str, str, tuple[int, ...]]] = []  # tag, path, the doubtful elements it is in
    line: list[str] = []
    linked, at, end, signed = 0, 0, len(html), False
    link: int | None = None  # how deep the open link began
    wraps = False  # whether it ends beyond its block, as links around whole cards do

    def close_block() -> None:
        nonlocal linked, signed
        text = " ".join(unescape("".join(line)).split())
        if text:
            container = next((path for tag, path, _ in reversed(stack) if tag not in LEAVES), "")
            blocks.append((container, text, linked, stack[-1][2] if stack else ()))
            signatures[container].append(signed and len(text) <= SIGNATURE_CHARACTERS)
        line.clear()
        linked, signed = 0, False

    while at < end:
        mark = MARKUP.search(html, at)
        text = html[at : mark.start() if mark else end]
        if text:
            line.append(text)
            linked += len(text) if link is not None else 0
        if not mark:
            break
        at, tag = mark.end(), (mark["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                following = None if mark["end"] else LINK.search(html, at)
                link, wraps = None if mark["end"] else len(stack), bool(following and following[1])
            signed = signed or tag in SIGNING or "class" in mark["rest"] and bool(SIGNATURE.search(class_names(mark["rest"])))
            if tag == "br":
                line.append(" ")
            continue
        close_block()
        if mark["end"]:
            open_at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            del stack[len(stack) if open_at is None else open_at :]
        if not wraps or link is not None and len(stack) < link:
            link = None
        if mark["end"]:
            continue
        if tag in RAW:
            close = re.compile(rf"</{tag}[^>]*(?:>|\Z)", re.I).search(html, at)
            at = close.end() if close else end
            continue
        if tag in VOID:
            continue
        while stack and (stack[-1][0] in CLOSED_BY_BLOCK or stack[-1][0] == tag == "li"):
            stack.pop()
        names = class_names(mark["rest"])
        signed = tag in SIGNING or bool(SIGNATURE.search(names))
        path, within = stack[-1][1:] if stack else ("", ())
        name = ".".join([tag, *sorted({re.sub(r"[\d/]+", "", n) for n in names.lower().split()} - {""})])
        named = None if tag in ("html", "body") else UNWANTED.search(names)
        own_header = tag == "header" and any(open_tag == "article" for open_tag, _, _ in stack)
        if tag in HIDDEN or tag in ASIDE and not own_header or named:
            within = (*within, len(doubts))
            doubts.append("hidden" if tag in HIDDEN else "large" if named and named["large"] else "small")
        stack.append((tag, f"{path}/{name}", within))
    close_block()
    return wanted_blocks(blocks, doubts), {path for path, signs in signatures.items() if is_list(path, signs)}


def is_list(path: str, signs: list[bool]) -> bool:
    """Whether a container's blocks are entries that each begin with a signature."""
    entries = sum(sign and not after for sign, after in zip(signs, signs[1:]))
    return signs[0] and entries > 1 and path.rpartition("/")[2] not in ("article", "main", "body")


def class_names(attributes: str) -> str:
    """The classes, id and role among a tag's attributes."""
    return " ".join("".join(m) for m in CLASS.findall(attributes))


def wanted_blocks(blocks: list[tuple[str, str, int, tuple[int, ...]]], doubts: list[str]) -> list[tuple[str, str, int]]:
    """The blocks outside unwanted elements. An element that holds most of the
    page's text outside links is wrapped around the article and so is wanted."""
    if not doubts:
        return [block[:3] for block in blocks]
    for settled in ({"hidden", "large"}, {"hidden"}):
        unwanted = {k for k, doubt in enumerate(doubts) if doubt in settled}
        sizes, total = [0] * len(doubts), 0
        for _, text, linked, within in blocks:
            if unwanted.isdisjoint(within):
                size = len(text) - min(linked, len(text))
                total += size
                for k in within:
                    sizes[k] += size
        if total:
            break
    unwanted.update(k for k, size in enumerate(sizes) if 2 * size <= total)
    return [block[:3] for block in blocks if unwanted.isdisjoint(block[3])]


def lies_in(path: str, outer: str) -> bool:
    return path == outer or path.startswith(f"{outer}/")


def without_paths(blocks: list[tuple[str, str, int]], unwanted: Iterable[str]) -> list[tuple[str, str, int]]:
    """The blocks outside the containers of unwanted paths, or all if none are."""
    unwanted = list(unwanted)
    return [b for b in blocks if not any(lies_in(b[0], path) for path in unwanted)] or blocks


def best_container(blocks: list[tuple[str, str, int]]) -> str | None:
    """The path whose direct blocks hold the most text outside links."""
    scores: dict[str, int] = defaultdict(int)
    for path, text, linked in blocks:
        scores[path] += len(text) - 2 * min(linked, len(text))
    return max(scores, key=lambda path: (scores[path], path)) if scores else None


def whole_article(blocks: list[tuple[str, str, int]], path: str, adds: float = ADDS) -> str:
    """The container around `path` that holds the whole article: the outermost
    <article>, or, without one, the outermost that has text beside links
    directly in it or whose other containers add at least the share `adds`."""
    steps = path.split("/")
    outermost = next((i for i, step in enumerate(steps) if step.partition(".")[0] == "article"), None)
    if outermost is not None:
        return "/".join(steps[: outermost + 1])
    own: dict[str, int] = defaultdict(int)
    for container, text, linked in blocks:
        if 2 * linked < len(text):
            own[container] += len(text) - linked
    size = lambda outer: sum(n for container, n in own.items() if lies_in(container, outer))
    best, held, outer = path, size(path), path
    while outer:
        outer = outer.rpartition("/")[0]
        if outer in own or size(outer) > (1 + adds) * held:
            best, held = outer, size(outer)
    return best


def main_container(blocks: list[tuple[str, str, int]]) -> str | None:
    """The path of the container that holds the page's whole article."""
    best = best_container(blocks)
    return None if best is None else whole_article(blocks, best)


def text_under(blocks: list[tuple[str, str, int]], path: str | None) -> str:
    """The blocks of the article within the containers of a path, one to a
    line. Lines directly around an <article>, such as its title, belong to it."""
    if path is None or not any(lies_in(b[0], path) for b in blocks):
        path = main_container(blocks)
    else:
        path = whole_article(blocks, path, float("inf"))
    if path is None:
        return ""
    around = path.rpartition("/")[2].partition(".")[0] == "article"
    return "\n".join(text for at, text, linked in blocks if lies_in(at, path) or around and lies_in(path, at) and 2 * linked < len(text))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), HOST, 1))


def page_votes(html: str | None) -> list[tuple[str, int, int, int, int]]:
    """What a page says of its containers: path, hash of its text, hash of the
    page's article, and whether it is the main one or a list beside it."""
    blocks, lists = page_blocks(html)
    main = main_container(without_paths(blocks, lists))
    if main is None:
        return []
    texts: dict[str, list[str]] = defaultdict(list)
    for path, text, _ in blocks:
        texts[path].append(text)
    digest = lambda lines: int.from_bytes(blake2b("\n".join(lines).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
    best = best_container(without_paths(blocks, lists))
    return [(main, 0, 0, 1, 0)] + [(path, digest(lines), digest(texts[best]), 0, int(path in lists)) for path, lines in texts.items() if not lies_in(best, path)]


def host_paths(pages: DataFrame) -> DataFrame:
    """Per host: path, the one that most pages hold for their article (among
    equals the first by name), and unwanted, the paths of notices and lists."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [(host, *v) for host, html in zip(batch.column("host").to_pylist(), batch.column("html")) for v in page_votes(html.as_py())]
            if votes:
                types = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*votes), types)], ["host", "path", "text", "article", "main", "listed"])

    votes = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(vote, "host string, path string, text long, article long, main long, listed long")
    # Copies of a page count once where texts are compared.
    votes = votes.groupBy("host", "path", "text", "article").agg(F.sum("main").alias("main"), F.sum("listed").alias("listed"))
    votes = votes.groupBy("host", "path", "text").agg(F.sum("main").alias("main"), F.sum("listed").alias("listed"), F.sum(F.when(F.col("article") != 0, 1).otherwise(0)).alias("pages"))
    again = F.sum(F.when(F.col("pages") >= REPEATS_ON, F.col("pages")).otherwise(0))
    paths = votes.groupBy("host", "path").agg(F.sum("main").alias("main"), F.sum("listed").alias("listed"), F.sum("pages").alias("pages"), again.alias("again"))
    unwanted = (F.col("main") == 0) & ((F.col("listed") > 0) | (F.col("again") > 0) & (F.col("again") >= REPEATS * F.col("pages")))
    winner = F.min_by(F.when(F.col("main") > 0, F.col("path")), F.struct(-F.col("main"), F.col("path")))
    return paths.groupBy("host").agg(winner.alias("path"), F.collect_list(F.when(unwanted, F.col("path"))).alias("unwanted"))


def main_text(pages: DataFrame) -> DataFrame:
    """Per row of `pages` (page_id, url, html): page_id, url, text (blocks in
    page order, one to a line; empty if none) and n_chars.

    A null html is empty. Pages without a url or host form a group of their
    own. Repeated rows and null ids each give their row; other columns are
    ignored.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = zip(batch.column("html"), batch.column("path"), batch.column("unwanted"))
            texts = [text_under(without_paths(text_blocks(h.as_py()), u.as_py() or []), p.as_py()) for h, p, u in read]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    winners = written(host_paths(pages), "host-paths")
    placed = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(winners, "host", "left")
    return placed.select("page_id", "url", "html", "path", "unwanted").mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")


def extract_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text(corpus_table(spark, root, "pages"))
