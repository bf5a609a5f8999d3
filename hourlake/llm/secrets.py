"""Find secrets in texts: known forms, and strings that compression cannot explain.

Known forms are assignments to secret names, cloud access keys and long hexadecimal
strings.  Beyond them, a value near a sensitive name is a candidate.  It is measured
by the bytes it adds when the text around it is compressed with zstandard, primed
with a dictionary of the words that identifiers are made of, in general and around
candidates in the whole corpus.  Words and identifiers cost little; random keys cost
nearly their full length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from hourlake.llm.scratch import free_name, stored
from hourlake.llm.text import pieces

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "novel"]
SPAN = "struct<start:int,end:int,kind:int>"
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_HEX_DIGITS = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
#: Names that make a nearby value a candidate; every match of ``_SENSITIVE`` has one.
_SENSITIVE_NAMES = (
    "auth", "bearer", "credential", "private", "passw", "pwd", "passphrase", "secret", "signature", "token", "key",
)
#: A name, what assigns or encloses its value in code, markup or headers, and the value.
_SENSITIVE = re.compile(
    r"""(?:bearer\x20+|(?:auth|bearer|credential|private|passw|pwd|passphrase|secret|signature|token|[_-]key|(?<![a-z])key)[a-z0-9_-]*"""
    r"""["'\])]{0,3}\x20*(?:[:=]{1,3}>?|->?|>)\x20*(?:(?:basic|bearer|token)\x20+)?["'(\[]{0,3})([a-z0-9+/_=-]{16,})""",
    re.IGNORECASE | re.ASCII,
)
#: Words that identifiers are made of, in names of one or of several words.
_PART = r"[A-Z]?[a-z]{3,}|[A-Z]{4,}"
#: Parts of identifiers that are common in any code.
COMMON_PARTS = """
    access account action active address admin algorithm apply array assert attribute auth authentication
    authorization available base block body buffer build button bytes cache calculate cancel category change channel
    character check class clean client close code collection column command common compare component config
    connection constant container content context control convert copy count create current customer data database
    date default delete description detail device directory disable display document domain download driver element
    email encoding endpoint engine entity entry environment error event example exception expected export factory
    field file filter fingerprint format function generate group handler hash header identifier image index info
    initialize input insert integer internal invalid item language length level library list listener load local
    location logger login manager message method model module number object offset operation option order output
    package page parameter parent parse password path pattern payment point position prefix process product profile
    property provider public query record reference register render repository request resource response result
    return role secret select sequence server service session settings signature source state status storage stream
    string system table target template test text time timestamp title token transaction type update upload user
    username validate value variable version view window write
""".split()
#: Characters around a candidate that prime its compression, on either side.
CONTEXT = 400
#: Parts of identifiers that the corpus adds to the dictionary, the most frequent last.
DICTIONARY_SIZE = 2_000
#: Added bytes per character from which a candidate counts as incompressible.
NOVELTY = 0.6


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, end and kind of every known form, by start, then kind."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _ASSIGN_NAMES):
        found += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    if b"x" * 32 in text.encode(errors="replace").translate(_HEX_DIGITS):
        found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, str, str]]:
    """Values near sensitive names outside known spans: start, end, text around them, value."""
    lowered = text.lower()
    if not any(name in lowered for name in _SENSITIVE_NAMES):
        return []
    # A value that stands there again does not explain itself.
    around = lambda m: (text[max(0, m.start(1) - CONTEXT) : m.start(1)] + text[m.end(1) : m.end(1) + CONTEXT]).replace(m[1], " ")
    return [
        (m.start(1), m.end(1), around(m), m[1])
        for m in _SENSITIVE.finditer(text)
        if not any(start < m.end(1) and m.start(1) < end for start, end, _ in known)
    ]


def added_bytes(around: str, value: str, compressor: zstandard.ZstdCompressor) -> int:
    """Compressed bytes that a value adds to the text around it."""
    size = lambda t: len(compressor.compress(t.encode(errors="replace")))
    return size(around + value) - size(around)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())]))
    others = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("around", pa.string()), ("value", pa.string())]))
    for batch in pieces(batches, "text"):
        spans, more = [], []
        for text in batch.column("text").to_pylist():
            known = known_spans(text)
            spans.append([{"start": s, "end": e, "kind": k} for s, e, k in known])
            more.append([dict(zip(("start", "end", "around", "value"), c)) for c in candidates(text, known)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(spans, kinds), pa.array(more, others)],
            ["row", "doc_id", "known", "candidates"],
        )


def _measure(dictionary: bytes):
    def novel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        compressor = zstandard.ZstdCompressor(
            level=9, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False
        )
        for batch in batches:
            added = []
            for around, value in zip(*(batch.column(c).to_pylist() for c in ("around", "value"))):
                added.append(added_bytes(around, value, compressor) / len(value))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "start", "end")), pa.array(added, pa.float64())],
                ["row", "start", "end", "novelty"],
            )

    return novel


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The secrets of every document: ``row``, ``doc_id`` and ``spans``.

    ``spans`` is an array of ``start``, ``end`` (code points, end exclusive) and
    ``kind`` (position in ``KINDS``), by start, then kind.  Known spans never
    overlap novel ones.  ``row`` is a hash of id and text, by which
    :func:`redact` finds the document again.  A null text counts as empty;
    repeated rows each get their row; other columns are ignored.
    """
    texts = docs.select(
        F.xxhash64(id_column, text_column).alias("row"),
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"row long, doc_id {kind}, known array<{SPAN}>, candidates array<struct<start:int,end:int,around:string,value:string>>"
    scanned = stored(texts.mapInArrow(_scan, schema), "secrets")

    found = scanned.where("size(candidates) > 0").dropDuplicates(["row"])
    each = found.select("row", F.inline("candidates"))
    parts = each.select(F.explode(F.regexp_extract_all(F.concat_ws(" ", "around", "value"), F.lit(_PART), 0)).alias("part"))
    common = parts.groupBy("part").count().where("count > 1").orderBy(F.desc("count"), "part").limit(DICTIONARY_SIZE)
    known = [form for part in COMMON_PARTS for form in (part, part.capitalize())]
    dictionary = " ".join([*known, *(r["part"][:40] for r in reversed(common.collect()))]).encode()
    novel = (
        each.mapInArrow(_measure(dictionary), "row long, start int, end int, novelty double")
        .where(F.col("novelty") >= NOVELTY)
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "end", F.lit(KINDS.index("novel")).alias("kind"))).alias("novel"))
    )
    empty = F.array().cast(f"array<{SPAN}>")
    spans = F.array_sort(F.concat("known", F.coalesce("novel", empty)))
    return scanned.join(novel, "row", "left").select("row", "doc_id", spans.alias("spans"))


def redact(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with each found secret replaced by ``mark``; all columns and rows stay."""
    row, spans = free_name(docs, "row"), free_name(docs, "spans")
    found = (
        find_secrets(docs, id_column, text_column)
        .where("size(spans) > 0")
        .select(F.col("row").alias(row), F.col("spans").alias(spans))
        .dropDuplicates([row])
    )
    # Spans come by start; one that overlaps the last only extends the gap.
    text = F.col(text_column)
    gap = lambda done, s: F.when(
        s["start"] >= done["at"],
        F.concat(done["kept"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark)),
    ).otherwise(done["kept"])
    cut = F.aggregate(
        spans,
        F.struct(F.lit("").alias("kept"), F.lit(0).alias("at")),
        lambda done, s: F.struct(gap(done, s).alias("kept"), F.greatest(done["at"], s["end"]).alias("at")),
        lambda done: F.concat(done["kept"], F.substring(text, done["at"] + 1, F.char_length(text))),
    )
    joined = docs.withColumn(row, F.xxhash64(id_column, text_column)).join(found, row, "left")
    return joined.withColumn(text_column, F.when(F.col(spans).isNull(), text).otherwise(cut)).select(*docs.columns)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    named = lambda spans: F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])
        ),
        ",",
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] < KINDS.index("novel"))
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(named(known), 256).alias("base_sha256"),
        named(F.col("spans")).alias("spans"),
        count(3).alias("n_novel"),
    )
