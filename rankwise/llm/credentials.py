"""Find credentials in texts and tell copied examples from ones that a single owner uses."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rankwise.llm.text import slices
from rankwise.session import reliable_checkpoint

#: Kinds in the order in which spans with one start are listed. The first three are always
#: reported; the others only where the corpus shows them to be specific to an owner.
KINDS = ("assign", "access", "hex", "issued", "login", "key")
BASE = 3
_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Tokens with an issuer's prefix, passwords in addresses, and private key blocks.
_ISSUED = re.compile(r"\b(?:gh[opsu]_|glpat-|xox[abprs]-|sk-|AIza|eyJ)[A-Za-z0-9_.-]{16,}")
_LOGIN = re.compile(r"(?<=://)[^\s:/@]++:[^\s:/@]{6,}+(?=@)")
#: A key goes from its BEGIN line to its END line, whatever headers, quotes or escaped line
#: ends lie between. One that is cut off has its headers and all that may be key text.
_KEY = re.compile(r"""-----BEGIN\x20([A-Z0-9\x20]*)PRIVATE\x20KEY-----
    (?: [^-]*+ (?:-(?!----)[^-]*+)*+ -----END\x20\1PRIVATE\x20KEY-----
      | (?:(?:\s|\\++[nr]|["'][\s+]*+["'])++ [A-Za-z][A-Za-z0-9-]*+: (?:[^\r\n\\]|\\++(?![nr]))*+)*+
        (?:[A-Za-z0-9+/=\s\\]|["'][\s+]*+["'])++ )""", re.VERBOSE)
#: A value seen with at most so many owners, and in at most so many repositories, counts as
#: specific to them. Beyond either it is a copied example, even if one owner has all copies.
MOST_OWNERS, MOST_REPOSITORIES = 2, 10
_SPAN = "struct<kind:int,start:int,end:int,value:long>"


def find_candidates(text: str) -> list[tuple[int, int, int, int]]:
    """Kind, start, end and value hash of every candidate, by start and then kind."""
    lower = text.lower()
    found = []
    if any(w in lower for w in _WORDS):
        found += [(0, *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(1, *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(2, *m.span(), m[0]) for m in _HEX.finditer(text)]
    found += [(3, *m.span(), m[0]) for m in _ISSUED.finditer(text)]
    if "://" in text:
        found += [(4, *m.span(), m[0]) for m in _LOGIN.finditer(text)]
    if "PRIVATE KEY-----" in text:
        found += [(5, *m.span(), m[0]) for m in _KEY.finditer(text)]
    return [(kind, start, end, int.from_bytes(hashlib.blake2b(value.encode("utf-8", "surrogatepass"),
                                                              digest_size=8).digest(), "little", signed=True))
            for start, kind, end, value in sorted((s, k, e, v) for k, s, e, v in found)]


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64())]))
    for batch in slices(batches):
        found = [[dict(zip(("kind", "start", "end", "value"), c)) for c in find_candidates(t)] if t else []
                 for t in batch.column("text").to_pylist()]
        rest = [c for c in batch.schema.names if c != "text"]
        yield pa.record_batch([*(batch.column(c) for c in rest), pa.array(found, kind)], [*rest, "found"])


def owner_specific(span: Column) -> Column:
    """Whether a span's value is rare enough to be someone's own."""
    return (span.owners <= MOST_OWNERS) & (span.repositories <= MOST_REPOSITORIES)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s.kind + 1), s.start.cast("string"), s.end.cast("string"))), ",")


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """Secrets of every text: doc_id, text_hash, base, spans.

    ``docs`` needs doc_id, text and the two columns that name a text's repository and its
    owner. ``base`` has the spans of the three fixed kinds. ``spans`` has these and the
    other kinds' candidates whose value is in few repositories of few owners (fields: kind,
    start, end, value, repositories, owners; ends exclusive, in code points). The distinct
    repositories and owners of a value are counted over the whole corpus from its hash, so
    examples copied from a manual are told apart from live-looking credentials.

    Texts that are null, empty or without a candidate have empty lists. A null owner
    counts as no owner. Each input row gives one result, repeated rows too.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                       F.col(repository).cast("string").alias("repository"),
                       F.col(owner).cast("string").alias("owner"), F.col("text").cast("string").alias("text"))
    scanned = rows.mapInArrow(_scan, f"doc_id long, text_hash long, repository string, owner string, found array<{_SPAN}>")
    scanned = reliable_checkpoint(scanned.withColumn("row", F.monotonically_increasing_id()))
    seen = scanned.where(F.size("found") > 0).select("row", "repository", "owner", F.explode("found").alias("span"))
    spread = seen.groupBy(F.col("span.value").alias("value")).agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
    counted = seen.select("row", "span", F.col("span.value").alias("value")).join(spread, "value")
    span = F.struct("span.start", "span.kind", "span.end", "value", "repositories", "owners")
    listed = (counted.select("row", span.alias("span")).where((F.col("span.kind") < BASE) | owner_specific(F.col("span")))
              .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans")))
    nothing = F.array().cast(listed.schema["spans"].dataType)
    return (scanned.join(listed, "row", "left")
            .select("doc_id", "text_hash", F.filter("found", lambda s: s.kind < BASE).alias("base"),
                    F.coalesce("spans", nothing).alias("spans")))


@F.pandas_udf(StringType())
def _masked(texts, spans):
    def cover(text, found):
        end, parts = 0, []
        for s in found:
            if s["end"] > end:
                parts += [text[end:max(end, s["start"])], "[secret]" if s["start"] >= end else ""]
                end = s["end"]
        return "".join([*parts, text[end:]])
    return texts.combine(spans, lambda t, s: t if s is None or t is None else cover(t, s))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Replace every secret found in ``docs`` by a placeholder; all rows and columns stay."""
    found = (find_secrets(docs).where(F.size("spans") > 0)
             .select(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__hash"),
                     F.transform("spans", lambda s: F.struct(s.start, s.end)).alias("__spans"))
             .dropDuplicates(["__doc", "__hash"]))
    same = docs.doc_id.eqNullSafe(found["__doc"]) & (F.xxhash64(docs.text) == found["__hash"])
    return (docs.join(found, same, "left").withColumn("text", _masked("text", "__spans"))
            .select(*docs.columns))
