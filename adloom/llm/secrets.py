"""Secrets in texts: known forms, and strings that nothing around them explains.

Beside fixed patterns for assigned passwords, cloud access keys and long hexadecimal
strings, every long string with a digit that follows a sensitive word is measured
for novelty: how many bytes it adds to a zstandard frame that already holds its
surroundings, with a compressor primed with common identifiers.  A name made of words
that stand around it adds a few bytes, a random key adds most of its own length.  Copies
of the string itself explain nothing, and all copies of a secret are secrets.  What is
reported makes the next string suspicious too, so keys of many lines and tokens of
many parts are followed to their end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.sharing import text_batches

#: Kinds of spans in their order; the first three are the fixed patterns.
KINDS = ("assign", "access", "hex", "novel")
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_SENSITIVE_WORDS = ("auth", "bearer", "cookie", "credential", "key", "passw", "pwd", "private", "secret", "session", "signature", "token")
_SENSITIVE = re.compile("|".join(_SENSITIVE_WORDS), re.IGNORECASE)
_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
#: The last line of a key block, which can be too short or too plain to be found by itself.
_LAST_LINE = re.compile(r"""(?:\\[nr]|[\s"',+]){1,48}([A-Za-z0-9+/=]{1,15}|[A-Za-z+/=]{16,80})(?:\\[nr]|[\s"',+]){1,48}-----END""")
#: Characters before a string in which a sensitive word or another secret makes it a candidate, and those on both sides that explain it.
NEAR, AROUND = 48, 512
#: A string is reported if it adds this many bytes, and this share of its own length.
LEAST_BYTES, LEAST_SHARE = 10, 0.5
#: Words that names in code and configuration are made of.
IDENTIFIERS = """
access account address admin app array async auth authorization await base64 bearer boolean bucket build byte cache
callback certificate class client cloud config connection const content context cookie count create credential data
database date debug default delete description development document domain element email encoding endpoint environment
error event example export false file format function global group handler hash header host https import index input
instance integer interface item json kernel key language length library license list local localhost logger login manager
master memory message method model module name namespace network null number object option order output package page
parameter parser password path placeholder policy port primary private process production profile project property
protocol provider public query queue region release request resource response result return role root schema script
secret security select self server service session signature source staging static status storage string style system
table target template test thread time timestamp token true type undefined update upload user username uuid value
variable version void window workspace 0000000000000000 0123456789abcdef ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz
"""
_IDENTIFIER = re.compile("|".join(sorted(IDENTIFIERS.split(), key=len, reverse=True)), re.IGNORECASE)


@cache
def _compressor() -> zstandard.ZstdCompressor:
    primer = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=primer, write_content_size=False, write_checksum=False, write_dict_id=False)


def has_sensitive_word(lower: str) -> bool:
    """Whether a text in lower case has a sensitive word; looking for one word after the other is far cheaper than the pattern of all."""
    plain = lower.replace("\u0131", "i").replace("\u017f", "s")  # the dotless i and the long s, which the pattern takes for these letters
    return any(word in plain for word in _SENSITIVE_WORDS)


def _core(string: str) -> str:
    """What copies of a string are known by: the value, if the string is a name with a value."""
    value = string.rstrip("=").rpartition("=")[2]
    return value if _LONG.fullmatch(value) else string


def added_bytes(text: str, start: int, end: int, without: str = "") -> int:
    """Compressed bytes that ``text[start:end]`` adds to its surroundings, from which copies of ``without`` are cut."""
    more = AROUND + len(without)  # holds also those copies whole that only reach into the surroundings
    before, after = text[max(0, start - more) : start], text[end : end + more]
    if without:
        before, after = (side.replace(without, "\n" * len(without)) for side in (before, after))
    around = (before[-AROUND:] + "\n" + after[:AROUND]).encode("utf-8", "replace")
    size = lambda data: len(_compressor().compress(data))
    return size(around + text[start:end].encode("utf-8", "replace")) - size(around)


def _is_novel(text: str, start: int, end: int) -> bool:
    """Whether neither common identifiers nor the surroundings explain a string; copies explain only names made of identifiers."""
    least = max(LEAST_BYTES, LEAST_SHARE * (end - start))
    if added_bytes(text, start, end) >= least:
        return True
    core = _core(text[start:end])
    more = AROUND + len(core)
    if core not in text[max(0, start - more) : start] and core not in text[end : end + more]:
        return False
    return len(_IDENTIFIER.sub("", core)) >= LEAST_BYTES and added_bytes(text, start, end, core) >= least


def _copies(text: str, secrets: set[str]) -> Iterator[tuple[int, int]]:
    """Where one of the secrets stands, alone or within a longer string; each has 16 characters or more."""
    sizes: dict[str, set[int]] = {}
    for secret in secrets:
        sizes.setdefault(secret[:16], set()).add(len(secret))
    for m in _LONG.finditer(text):
        at, end = m.span()
        while at + 16 <= end:
            fits = [n for n in sizes.get(text[at : at + 16], ()) if text[at : at + n] in secrets]
            if fits:
                yield at, at + max(fits)
            at += max(fits, default=1)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then kind; ends are exclusive.

    Spans of one kind never overlap; those of different kinds can, but a novel
    string is one that no fixed pattern covers.
    """
    if not text:
        return []
    found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    if found or has_sensitive_word(lower):
        known = sorted(found)
        at = reach = 0
        novel = set()
        last = -NEAR  # where the last secret ends; long hexadecimal strings are often no secrets, so they count in a sensitive place only
        suspicious = lambda start: start - last < NEAR or _SENSITIVE.search(text, max(0, start - NEAR), start)
        for m in _LONG.finditer(text):
            start, end = m.span()
            while at < len(known) and known[at][0] < end:
                if known[at][1] != 2 or suspicious(known[at][0]):
                    last = max(last, known[at][2])
                reach = max(reach, known[at][2])
                at += 1
            if reach <= start and suspicious(start):
                if _is_novel(text, start, end):
                    found.append((start, 3, end))
                    novel.add(_core(text[start:end]))
                    last = end
                    if rest := _LAST_LINE.match(text, end):
                        found.append((rest.start(1), 3, rest.end(1)))
                        reach = last = rest.end(1)
        if novel:
            known, at, reach = sorted((s, e) for s, _, e in found), 0, 0
            for start, end in _copies(text, novel):
                while at < len(known) and known[at][0] < end:
                    reach = max(reach, known[at][1])
                    at += 1
                if reach <= start:
                    found.append((start, 3, end))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with a mark in place of each stretch that spans cover."""
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], f"[{kind} removed]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def without_secrets(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a mark in place of every secret in ``text``; all else stays as it is."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            texts = [text and redact(text, find_secrets(text)) for text in batch["text"].to_pylist()]
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch["text"].type))

    return docs.mapInArrow(clean, docs.schema)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, secrets, redacted``: the spans of each whole text and the text without them.

    ``secrets`` lists ``kind, start, end`` in code points.  ``redacted`` is null where
    nothing was found.  Null and empty texts have no secrets; rows with equal or null
    doc_ids each give a row; other columns are ignored.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            texts = batch["text"].to_pylist()
            found = [find_secrets(text) for text in texts]
            rows = [[dict(zip(("kind", "start", "end"), span)) for span in own] for own in found]
            clean = [redact(text, own) if own else None for text, own in zip(texts, found)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, spans), pa.array(clean, pa.string())], names=["doc_id", "secrets", "redacted"])

    schema = "doc_id long, secrets array<struct<kind: string, start: long, end: long>>, redacted string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, schema)
