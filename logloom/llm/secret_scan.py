"""Find credentials in texts, weak ones only where their other parts stand nearby.

Long assigned values, access key ids and long hexadecimal strings are reported on
their own. A short assigned value alone says little; next to an account name or an
endpoint it completes a usable credential. Such values are linked with the
identifiers and endpoints whose intervals lie within reach in the same paragraph.
Lines of settings belong together however many there are, so they add no distance.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.tables import texts

#: Reported on their own, with the group whose length counts and its least length.
STRONG = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: Reported beside an identifier or endpoint only.
WEAK_SECRET = re.compile(
    r"""\b(?:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|private)_?key)["']?\x20*[:=]\x20*["']?[^\s"',;]{6,}""",
    re.IGNORECASE | re.ASCII,
)
IDENTIFIER = re.compile(
    r"""\b(?:user(?:_?name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
    re.IGNORECASE | re.ASCII,
)
ENDPOINT = re.compile(
    r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+|\b(?:host(?:name)?|endpoint|server)["']?\x20*[:=]\x20*["']?[\w.-]{3,}""",
    re.IGNORECASE | re.ASCII,
)
SCOPE_END = re.compile(r"\n[ \t\r]*\n")
#: How a line of settings starts: a key, or a comment, section or bracket between keys.
SETTING = re.compile(r"""[ \t]*(?:[#;\[\]{}]|//|(?:-[ \t]+|export[ \t]+)?["']?[\w.-]+["']?[ \t]*[:=])""")
MOST_SETTING_WORDS = 8
KINDS = (*STRONG, "linked")
SPANS = "array<struct<kind:string,start:long,end:long>>"

Span = tuple[str, int, int]


def scan_secrets(docs: DataFrame, reach: int | None = 400) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start and end (exclusive) in characters, by start.

    Kinds are ``assign``, ``access``, ``hex`` and, for weak values with another part in
    their paragraph, ``linked``. At most ``reach`` characters of prose may lie between the
    two, and any number of settings; without ``reach``, the paragraph is the only bound. Null and empty texts have no spans; repeated rows give
    equal rows. Each text is scanned where it is read: nothing is shuffled.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py(), reach)] for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return texts(docs).mapInArrow(scan, f"doc_id long, spans {SPANS}")


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", reach: int | None = 400) -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by ``mask``.

    Spans that touch or overlap become one mask. Null texts stay null. ``reach`` is that
    of :func:`scan_secrets`.
    """

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            masked = pa.array([_masked(t.as_py(), mask, reach) for t in batch.column(place)], pa.string())
            yield batch.set_column(place, batch.schema.field(place), masked)

    return docs.mapInArrow(replace, docs.schema)


def span_list(spans: Column, *kinds: str) -> Column:
    """Spans of some kinds as ``kind:start:end``, joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(text: str, reach: int | None = 400) -> list[Span]:
    found = [
        (kind, m.start(), m.end())
        for kind, (pattern, group, least) in STRONG.items()
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    found += _linked(text, found, reach)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _linked(text: str, strong: list[Span], reach: int | None) -> list[Span]:
    """Weak values with an identifier or endpoint within reach in their paragraph."""
    weak = [m.span() for m in WEAK_SECRET.finditer(text)]
    alone = [[(start, end) for k, start, end in strong if k == kind] for kind in STRONG]
    weak = [span for span in weak if not any(_overlaps(span, parts) for parts in alone)]
    if not weak:
        return []
    others = [
        [m.span() for m in IDENTIFIER.finditer(text)],
        [m.span() for m in ENDPOINT.finditer(text)],
        alone[list(STRONG).index("access")],
    ]
    scope_ends = [m.start() for m in SCOPE_END.finditer(text)]
    places, most = _places(text), len(text) if reach is None else reach
    return [("linked", *span) for span in weak if any(_has_neighbour(span, parts, scope_ends, places, most) for parts in others)]


def _places(text: str) -> tuple[list[int], list[int]]:
    """The start of each line, and how many characters before it are not in lines of settings."""
    starts, places, start, place = [], [], 0, 0
    for line in text.split("\n"):
        starts.append(start)
        places.append(place)
        start += len(line) + 1
        comment = line.lstrip()[:1] in ("#", ";", "/")
        if not (SETTING.match(line) and (comment or len(line.split(None, MOST_SETTING_WORDS)) <= MOST_SETTING_WORDS)):
            place += len(line) + 1
    return starts, places


def _distance(end: int, start: int, places: tuple[list[int], list[int]]) -> int:
    """Characters from ``end`` to a later ``start``, without the lines of settings between them."""
    line, other = bisect_right(places[0], end) - 1, bisect_right(places[0], start) - 1
    if line >= other:
        return start - end
    rest = min(places[0][line + 1] - end, places[1][line + 1] - places[1][line])  # none in a line of settings
    return rest + places[1][other] - places[1][line + 1] + start - places[0][other]


def _overlaps(span: tuple[int, int], parts: list[tuple[int, int]]) -> bool:
    before = bisect_left(parts, (span[1],)) - 1  # the last part that starts before the span ends
    return before >= 0 and parts[before][1] > span[0]


def _has_neighbour(
    span: tuple[int, int], parts: list[tuple[int, int]], scope_ends: list[int], places: tuple[list[int], list[int]], reach: int
) -> bool:
    """Whether one of the parts, which don't overlap, lies near the span in its scope.

    Only the parts next to the span on either side need a look.
    """
    start, end = span
    scope = bisect_right(scope_ends, start)
    after = bisect_left(parts, (start, start))
    return any(
        _distance(end, part_start, places) <= reach and _distance(part_end, start, places) <= reach and bisect_right(scope_ends, part_start) == scope
        for part_start, part_end in parts[max(0, after - 1) : after + 1]
    )


def _masked(text: str | None, mask: str, reach: int | None) -> str | None:
    if not text:
        return text
    kept, done, open_mask = [], 0, False
    for _, start, end in find_secrets(text, reach):
        if not open_mask or start > done:
            kept += [text[done:start], mask]
            open_mask = True
        done = max(done, end)
    return "".join([*kept, text[done:]])
