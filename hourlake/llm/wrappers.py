"""Extract the main text of web pages with wrappers inferred per host.

Pages of one host mostly come from one template.  Their tag streams are aligned one
after another into a union-free regular expression: runs that repeat become repeated
groups, what some pages lack becomes optional, texts that vary become slots, and texts
that are the same on all of a host's pages stay literals.  What fills a wrapper's slots
inside the element that holds the host's articles is the main text; literals belong to
the template.  Names of tags and classes tell the rest of the boilerplate, and all of it
on hosts with few pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from hourlake.llm.scratch import stored
from hourlake.llm.text import pieces

#: Different pages that a host needs before texts count as literals of its template,
#: and the share of these pages that must have such a text.
LITERAL_PAGES = 10
LITERAL_SHARE = 0.9
#: Parts in which a host's page structures are aligned before these are aligned.
PARTS_PER_HOST = 64
#: Share of a host's text that the article's element must hold.
MAIN_SHARE = 0.8

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_BOILERPLATE = set(
    "nav header footer aside form script style noscript iframe template head title menu dialog button select "
    "textarea svg object embed audio video".split()
)
_BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
_ARTICLES = ("article", "main")
#: Headings carry ids to link to, which say what they are about, not what they are.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_IN_ARTICLE_HEADER = re.compile(r"(?<![^\s_-])header(?![^\s_-])", re.IGNORECASE)
#: Elements that hold a piece of an article, not the article.
_PARTS = set("p h1 h2 h3 h4 h5 h6 li dd dt td th tr pre blockquote figcaption".split())


@dataclass
class Element:
    """An open element: its token in the stream and whether it is boilerplate."""

    name: str
    token: str
    boilerplate: bool


@dataclass
class Block:
    """The text of one block and the tokens of the elements around it."""

    path: tuple[str, ...]
    boilerplate: bool
    parts: list[str] = field(default_factory=list)

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def blocks_of(page: str) -> tuple[list[str], list[Block]]:
    """A page's stream of block tags and text slots, and its blocks of text."""
    stream: list[str] = []
    blocks: list[Block] = []
    stack: list[Element] = []
    at, fresh = 0, True

    def add(text: str) -> None:
        nonlocal fresh
        if not text:
            return
        if fresh:
            if not text.strip():
                return
            blocks.append(Block(tuple(e.token for e in stack), any(e.boilerplate for e in stack)))
            stream.append("#")
            fresh = False
        blocks[-1].parts.append(text)

    while match := _TAG.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        closing, name = match[1], (match[2] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "br" and not fresh:
                blocks[-1].parts.append(" ")
            continue
        fresh = True
        if closing:
            places = [i for i, e in enumerate(stack) if e.name == name]
            if places:
                stream.extend(f"/{e.name}" for e in reversed(stack[places[-1] :]))
                del stack[places[-1] :]
            continue
        if name in _VOID:
            continue
        if stack and stack[-1].name == "p" or stack and stack[-1].name == name == "li":
            stream.append(f"/{stack.pop().name}")
        named = " ".join(filter(None, (x for m in _NAMED.findall(match[3]) for x in m)))
        # Numbers in names mostly number the pages.
        kind = " ".join(re.sub(r"\d+", "", named).split())
        token = f"{name}.{kind}" if kind else name
        # The words around an article may carry any class; its own element never counts.
        plain = name in _ARTICLES or name in _HEADINGS or name in ("html", "body")
        inside = any(e.name in _ARTICLES for e in stack)
        # An article's own header has its title.
        words = _IN_ARTICLE_HEADER.sub("", named) if inside else named
        by_name = not plain and bool(_BOILERPLATE_NAMES.search(words))
        element = Element(name, token, by_name or name in _BOILERPLATE and not (inside and name == "header"))
        stream.append(token)
        if name in _RAW and not match[3].endswith("/"):
            end = re.compile(f"</{name}\\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            stream.append(f"/{name}")
        else:
            stack.append(element)
    add(page[at:])
    return stream, blocks


def fold(stream: list[str]) -> list[str]:
    """Write elements that follow their like as one repeated group: ``(li # /li)+``."""
    out: list[str] = []
    starts: list[int] = []
    for token in stream:
        if not token.startswith("/") and token != "#":
            starts.append(len(out))
        out.append(token)
        if token.startswith("/") and starts:
            group = out[starts.pop() :]
            size = len(group)
            before = out[: len(out) - size]
            if before[-1:] == [")+"] and before[-size - 1 : -1] == group:
                out = before
            elif before[-size:] == group:
                out = [*before[:-size], "(", *group, ")+"]
    return out


def text_key(text: str) -> str:
    """A literal's token in a wrapper."""
    return f"={xxhash.xxh3_64_hexdigest(text)}"


def outline(stream: list[str], blocks: list[Block], literals: set[str]) -> list[str]:
    """A page's folded stream with its literals; text parts in a row are one repeated slot."""
    out: list[str] = []
    texts = iter(blocks)
    for token in stream:
        if token == "#":
            block = next(texts)
            key = text_key(block.text()) if literals else ""
            token = key if key in literals else "#"
            if out[-1:] == ["#"] == [token]:
                continue
        elif token.removeprefix("/").split(".")[0] in _PARTS:
            continue
        out.append(token)
    return fold(out)


def align(wrapper: list[tuple[str, bool]], other: list[tuple[str, bool]]) -> list[tuple[str, bool]]:
    """Merge two wrappers of tokens, each optional or not.

    A token in both is optional if it is in either; what only one of them has becomes optional.
    """
    merged: list[tuple[str, bool]] = []
    matcher = SequenceMatcher(None, [t for t, _ in wrapper], [t for t, _ in other], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            merged += [(t, one or two) for (t, one), (_, two) in zip(wrapper[a:b], other[c:d])]
        else:
            merged += [(t, True) for t, _ in wrapper[a:b] + other[c:d]]
    return merged


def text_lengths(blocks: list[Block], literals: set[str]) -> dict[str, int]:
    """Characters of content within each element, by token."""
    lengths: dict[str, int] = {}
    for block in blocks:
        if not block.boilerplate and not (literals and text_key(block.text()) in literals):
            size = sum(map(len, block.parts))
            for token in set(block.path):
                lengths[token] = lengths.get(token, 0) + size
    return lengths


def main_text(blocks: list[Block], element: str | None, literals: set[str]) -> str:
    """The article's blocks, one to a line.

    Pages without the host's element give their own article element, else all but
    boilerplate.  A page with nothing but literals keeps them.
    """
    plain = [b for b in blocks if not b.boilerplate]
    varying = [b for b in plain if text_key(b.text()) not in literals] if literals else plain
    content = varying or plain
    inside = [b for b in content if element in b.path]
    own = inside or [b for b in content if any(t.split(".")[0] in _ARTICLES for t in b.path)]
    return "\n".join(filter(None, (b.text() for b in own or content)))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        rows = set()
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            found = {text_key(b.text()) for b in blocks_of(page)[1] if not b.boilerplate}
            key = xxhash.xxh3_64_intdigest("".join(sorted(found))) >> 1
            rows.update((host, key, text) for text in found | {""})
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["host", "page", "text"])


def template_texts(pages: DataFrame) -> DataFrame:
    """``host`` and ``literals``, the texts that nearly all its different pages have."""
    found = pages.mapInArrow(_texts, "host string, page long, text string")
    counts = found.groupBy("host", "text").agg(F.count_distinct("page").alias("pages"))
    common = stored(counts.where(F.col("pages") >= LITERAL_PAGES), "texts")
    totals = common.where("text = ''").select("host", F.col("pages").alias("all_pages"))
    literal = (F.col("text") != "") & (F.col("pages") >= LITERAL_SHARE * F.col("all_pages"))
    return common.join(totals, "host").where(literal).groupBy("host").agg(F.collect_list("text").alias("literals"))


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        found: dict[tuple[str, str, str], int] = {}
        for host, page, known in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "literals"))):
            stream, blocks = blocks_of(page)
            literals = set(known or ())
            key = (host, "structure", "\n".join(outline(stream, blocks, literals)))
            found[key] = found.get(key, 0) + 1
            for token, size in text_lengths(blocks, literals).items():
                found[host, "length", token] = found.get((host, "length", token), 0) + size
        columns = [*zip(*found), list(found.values())]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["host", "kind", "value", "n"])


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    wrapper: list[tuple[str, bool]] = []
    rows = [(-n, list(zip(tokens, optional))) for n, tokens, optional in zip(group["n"], group["tokens"], group["optional"])]
    for _, page in sorted(rows):
        wrapper = align(wrapper, page) if wrapper else page
    tokens, optional = map(list, zip(*wrapper)) if wrapper else ([], [])
    return pd.DataFrame({"host": [group["host"].iloc[0]], "n": [group["n"].sum()], "tokens": [tokens], "optional": [optional]})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host: its wrapper and the element that holds its articles.

    ``pages`` has ``host``, ``html`` and ``literals``.  The wrapper is in ``tokens`` and
    ``optional``, of the same length; ``element`` is an ``article`` or ``main`` element if
    the template has one, else the innermost element with most of the text, or null.
    """
    found = pages.mapInArrow(_outlines, "host string, kind string, value string, n long")
    counted = stored(found.groupBy("host", "kind", "value").agg(F.sum("n").alias("n")), "outlines")

    tokens = F.split("value", "\n")
    structures = counted.where("kind = 'structure'").select(
        "host", "n", tokens.alias("tokens"), F.array_repeat(F.lit(False), F.size(tokens)).alias("optional"),
        F.pmod(F.xxhash64("value"), F.lit(PARTS_PER_HOST)).alias("part"),
    )
    schema = "host string, n long, tokens array<string>, optional array<boolean>"
    wrappers = structures.groupBy("host", "part").applyInPandas(_merge, schema).groupBy("host").applyInPandas(_merge, schema)

    lengths = counted.where("kind = 'length' and n > 0").withColumn("name", F.substring_index("value", ".", 1))
    totals = lengths.groupBy("host").agg((F.max("n") * MAIN_SHARE).alias("most"))
    rank = F.when(F.col("name") == _ARTICLES[0], 2).when(F.col("name") == _ARTICLES[1], 1)
    large = ~F.col("name").isin(*_PARTS) & (F.col("n") >= F.col("most"))
    elements = lengths.join(totals, "host").groupBy("host").agg(
        F.max(F.when(rank.isNotNull(), F.struct(rank.alias("rank"), "n", "value")))["value"].alias("article"),
        F.collect_list(F.when(large, F.col("value"))).alias("large"),
    )
    places = F.transform("large", lambda e: F.struct(F.array_position("tokens", e).alias("place"), e.alias("element")))
    element = F.coalesce("article", F.array_max(places)["element"])
    return wrappers.join(elements, "host", "left").select("host", "tokens", "optional", element.alias("element"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        columns = (batch.column(c).to_pylist() for c in ("html", "element", "literals"))
        texts = [main_text(blocks_of(page)[1], element, set(known or ())) for page, element, known in zip(*columns)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
        )


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of every page.

    Blocks come in page order, one to a line, with character references decoded and
    white space within a block as one space.  A null or empty page has an empty text;
    pages without a host share a wrapper; repeated rows each get their row.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    known = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    literals = stored(template_texts(known.select("host", "html")), "literals")
    inferred = infer_wrappers(known.select("host", "html").join(literals, "host", "left"))
    wrappers = stored(
        inferred.select("host", "element", F.filter("tokens", lambda t: t.startswith("=")).alias("literals")), "wrappers"
    )
    kind = pages.schema["page_id"].dataType.simpleString()
    return known.join(wrappers, "host", "left").mapInArrow(_extract, f"page_id {kind}, url string, text string")


def article_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_articles(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
