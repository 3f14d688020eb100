"""Fingerprints of texts as Merkle trees: passages, sections of passages, and the whole text.

A passage is a line, or a part of a long line that ends with a sentence.  Sections end where a passage's
own hash says so, so that an insertion changes only its section.  Equal roots mean equal texts.  Where roots
differ, equal sections are passed over and the passages of the others tell where the texts differ.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE = re.compile(r"[^\n]{32,256}?(?:(?<=[.!?])\s|\n)|[^\n]{0,256}\n?")
SECTION_PASSAGES = 8
NODE = 8  # hexadecimal digits that a fingerprint keeps of a section's or passage's hash


def node(parts: bytes) -> bytes:
    return blake2b(parts, digest_size=16).digest()


def fingerprint(text: str) -> str:
    """The root, a colon, and the sections joined by dots: each its own hash and those of its passages."""
    sections, written, passages = [], [], []
    found = [node(p.encode()) for p in PASSAGE.findall(text) if p]
    for i, passage in enumerate(found):
        passages.append(passage)
        if passage[-1] % SECTION_PASSAGES == 0 or i == len(found) - 1:
            sections.append(node(b"".join(passages)))
            written.append("".join(x.hex()[:NODE] for x in (sections[-1], *passages)))
            passages = []
    return node(b"".join(sections)).hex() + ":" + ".".join(written)


def passages_of(section: str) -> list[str]:
    return [section[i : i + NODE] for i in range(NODE, len(section), NODE)]


def differences(one: str, other: str) -> tuple[list[int], list[int]]:
    """Numbers of the passages, counted through each text, that have no equal in the other text."""
    (root, _, left), (other_root, _, right) = one.partition(":"), other.partition(":")
    if root == other_root:
        return [], []
    sides = [[s for s in side.split(".") if s] for side in (left, right)]
    equal = Counter(sides[0]) & Counter(sides[1])
    open_passages = []
    for sections in sides:
        passed, start, rest = Counter(equal), 0, []
        for section in sections:
            passages = passages_of(section)
            if passed[section]:
                passed[section] -= 1
            else:
                rest += enumerate(passages, start)
            start += len(passages)
        open_passages.append(rest)
    equal = Counter(p for _, p in open_passages[0]) & Counter(p for _, p in open_passages[1])
    found = []
    for rest in open_passages:
        passed, changed = Counter(equal), []
        for i, passage in rest:
            if passed[passage]:
                passed[passage] -= 1
            else:
                changed.append(i)
        found.append(changed)
    return found[0], found[1]


def likeness(one: str, other: str) -> float:
    """Share of both texts' passages that have an equal in the other text: 1 for equal texts, and for those of the same passages in another order."""
    if one == other:
        return 1.0
    sizes = [sum(len(s) // NODE - 1 for s in x.partition(":")[2].split(".") if s) for x in (one, other)]
    return 1 - sum(map(len, differences(one, other))) / sum(sizes)


def fingerprints(docs: DataFrame, text_col: str = "text", versions: Sequence[str] = (), keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per row: the columns `keep`, the text's fingerprint and, for every column of another version of it,
    <version>_fingerprint, near_<version> (likeness, 0 to 1) and <version>_changed (numbers of the text's passages that it lacks).

    Null texts count as empty; an empty text is like no other.  Repeated rows stay repeated.
    """
    texts = [text_col, *versions]
    names = ["fingerprint", *(n for v in versions for n in (f"{v}_fingerprint", f"near_{v}", f"{v}_changed"))]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, *others = ([fingerprint(t.as_py() or "") for t in batch[f"text{i}"]] for i in range(len(texts)))
            columns = [pa.array(own, pa.string())]
            for other in others:
                columns += [pa.array(other, pa.string()), pa.array(map(likeness, own, other), pa.float64()),
                            pa.array([differences(*pair)[0] for pair in zip(own, other)], pa.list_(pa.int32()))]
            yield pa.record_batch([batch[c] for c in keep] + columns, [*keep, *names])

    rows = docs.select(*keep, *(F.col(c).alias(f"text{i}") for i, c in enumerate(texts)))
    kinds = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep]
    kinds += ["fingerprint string", *(f"`{v}_fingerprint` string, `near_{v}` double, `{v}_changed` array<int>" for v in versions)]
    return rows.mapInArrow(each, ", ".join(kinds))
