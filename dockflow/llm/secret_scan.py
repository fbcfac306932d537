"""Passwords, keys and tokens in texts: known forms, and strings that nothing around them explains."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Forms of secrets in order of rank: the pattern, the group whose length counts, and the least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
#: Strings found by their novelty alone.
NOVEL = "novel"
#: Words that make a place sensitive, and how many characters after one a string may begin.
SENSITIVE = re.compile(r"pass(?:word|wd|phrase)|pwd|secret|token|credential|bearer|private|signature|(?:api|access|auth|encryption)[ _-]?key", re.ASCII | re.IGNORECASE)
REACH = 40
#: A string that may be a secret.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: A candidate is reported if each of its characters adds at least so many bits to its compressed surroundings.
NOVEL_BITS = 5.5
#: Characters of text before and after a candidate that it is measured against.
AROUND = 200
#: Parts of identifiers: a lower-case run with the letter before it.
PART = re.compile(r"[A-Za-z][a-z]{3,}")
#: Bytes of the dictionary of frequent parts.
DICTIONARY_BYTES = 1 << 16
#: Distinct parts that a task counts before it passes them on.
PARTS_HELD = 100_000

# A text without a match of this has no secret.  The search is linear in the text, so it spares most texts the slower patterns.
_WORTH_READING = f"(?i:{SENSITIVE.pattern}|api_?key)|AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}}"


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of identifiers in all texts, counted in portions: part, count."""

    def portion(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["part", "count"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(m[0] for m in PART.finditer(text.as_py() or ""))
            if len(counts) > PARTS_HELD:
                yield portion(counts)
                counts.clear()
    yield portion(counts)


def identifier_dictionary(documents: DataFrame, most_bytes: int = DICTIONARY_BYTES) -> bytes:
    """The most frequent parts of identifiers in all texts, the commonest last, where they are cheapest to refer to."""
    counted = documents.select("text").mapInArrow(_count_parts, "part string, count long").groupBy("part").agg(F.sum("count").alias("count"))
    shortest = 5  # a part and a space
    common = [row["part"] for row in counted.orderBy(F.desc("count"), "part").limit(most_bytes // shortest).collect()]
    text, size = [], 0
    for part in common:
        size += len(part) + 1
        if size > most_bytes:
            break
        text.append(part)
    return " ".join(reversed(text)).encode()


def novelty(dictionary: bytes) -> Callable[[str, int, int], float]:
    """A function of (text, start, end): bits that each character there adds to the compressed text around it."""
    primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(dictionary) >= 8 else None
    compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)

    def bits(text: str, start: int, end: int) -> float:
        before, after = text[max(0, start - AROUND) : start], text[end : end + AROUND]
        whole, rest = (len(compressor.compress(x.encode())) for x in (before + text[start:end] + after, before + after))
        return 8 * (whole - rest) / (end - start)

    return bits


def secrets_of(text: str, bits: Callable[[str, int, int], float]) -> list[tuple[int, str, int]]:
    """Start, kind and end of each secret in ``text``, in order of start and rank of kind."""
    found = []
    for kind, (pattern, group, least) in FORMS.items():
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    seen = set()
    for word in SENSITIVE.finditer(text):
        for m in CANDIDATE.finditer(text, word.end()):
            if m.start() > word.end() + REACH:
                break
            known = any(start < m.end() and m.start() < end for start, _, end in found)
            if not known and m.span() not in seen and bits(text, *m.span()) >= NOVEL_BITS:
                seen.add(m.span())
    found += [(start, NOVEL, end) for start, end in seen]
    rank = {kind: k for k, kind in enumerate([*FORMS, NOVEL])}
    return sorted(found, key=lambda x: (x[0], rank[x[1]]))


def find_secrets(documents: DataFrame) -> DataFrame:
    """The secrets of each document: doc_id, secrets (kind, start, end in characters, end exclusive).

    ``documents`` has the columns doc_id and text; other columns are ignored.
    Secrets are strings of the known ``FORMS``, and strings near a ``SENSITIVE``
    word that do not compress: neither the text around them nor a dictionary of
    the corpus's identifiers has anything like them.  NULL and empty texts have
    none.  Every row is returned, repeated ones too.
    """
    dictionary = identifier_dictionary(documents)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = novelty(dictionary)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts = batch["text"]
            worth = pc.match_substring_regex(texts, _WORTH_READING).fill_null(False).to_pylist()
            found = [secrets_of(text.as_py(), bits) if read else [] for text, read in zip(texts, worth)]
            rows = [[{"kind": k, "start": s, "end": e} for s, k, e in secrets] for secrets in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "secrets"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, secrets array<struct<kind: string, start: long, end: long>>"
    return documents.select("doc_id", "text").mapInArrow(scan, schema)
