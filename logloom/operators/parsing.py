"""Raw log lines to typed rows, for ten formats at once.

Every line is stripped, classified by fixed precedence and cut into fields
with native column expressions, so the work stays inside whole-stage code
generation, never leaves the JVM and scales with the number of scan splits.
No step shuffles.

Precedence: the two access patterns are tried first, combined before common;
the first that matches decides, and if its time is invalid the line moves on
to the system patterns. Among the system patterns the first match decides,
and an invalid time rejects the line.

One regular-expression pass per tried pattern
---------------------------------------------
Trying a pattern is a single ``regexp_replace`` that rewrites a matching
line into a *canonical* string: a leading space (a stripped line never starts
with one, so it marks a match), a one-letter format tag, then the captured
groups joined by separators that the preceding group's own pattern cannot
contain. Each canonical string is split once into an array column, and
fields are read from it by position. A line that no pattern matches comes
back unchanged. System patterns are tried one projection at a time and only
for lines still unmatched, so a line costs as many regex passes as the
position of its winning pattern.

Plan shape
----------
Every intermediate is its own projection (Catalyst keeps a projection whose
expensive columns are read more than once), the projections are kept narrow
so each generated method stays small enough for the JVM to compile, branches
compare small integer format codes, and accepted rows leave through a
generator so that filters on parsed columns are never copied back into the
classifier. The column trees are built once per Spark application.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import levels, timeparse
from ..functions.patterns import (
    ACCESS_FORMATS,
    DETECT_ORDER,
    JAVA_PATTERNS,
    SYSTEM_PARSE_ORDER,
)
from ..functions.text import is_blank, strip_line

ACCESS = "access"
SYSTEM = "system"

ACCESS_OUTPUT = [
    "file", "line_no", "ip", "timestamp", "utc_offset_sec", "method", "path",
    "status", "size", "referer", "user_agent",
]
SYSTEM_OUTPUT = ["file", "line_no", "timestamp", "level", "source", "message", "hostname", "pid"]

# Canonical layouts: the replacement for each pattern's groups (see the module
# docstring), after the leading space and a one-letter format tag. A space
# separates groups that hold no white space, and the last group of a layout is
# the only one that may contain its own separator.
LAYOUTS = {
    # status size ip method path time]referer"agent
    "nginx_combined": ' $5 $6 $1 $3 $4 $2]$7"$8',
    # status size ip method path time
    "apache_common": " $5 $6 $1 $3 $4 $2",
    # level time]message
    "apache_error": " $2 $1]$3",
    # host service pid time]message
    "syslog": " $2 $3 $4 $1]$5",
    # time(19)level source<LF>message  (the lazy bracket text holds no line break)
    "zookeeper": " $1$2 $3\n$4",
    # time(19)level class message
    "hadoop": " $1$2 $4 $5",
    # time(19)pid level module message
    "openstack": " $1$2 $3 $4 $6",
    # time(17)level source:message
    "spark": " $1$2 $3:$4",
    # time(19)level component message
    "windows": " $1$2 $3 $4",
    # date(6)time(6)pid level source:message
    "hdfs": " $1$2$3 $4 $5:$6",
}


FORMAT_TAGS = {fmt: chr(ord("A") + i) for i, fmt in enumerate(LAYOUTS)}
# Branches compare small integer codes (tag A is 1), not format names.
FORMAT_CODES = {fmt: i + 1 for i, fmt in enumerate(LAYOUTS)}
TAGGED_LAYOUTS = {fmt: " " + FORMAT_TAGS[fmt] + layout[1:] for fmt, layout in LAYOUTS.items()}
BODY = 3  # position where a canonical string's groups start


_PLANS: dict = {}


def _cached(key: tuple, build):
    """Column trees built once per Spark application and reused by every query.

    Building them costs thousands of calls into the JVM; the trees are
    unresolved expressions, so any DataFrame may use them.
    """
    sc = SparkContext._active_spark_context
    full_key = (sc.applicationId if sc is not None else None, *key)
    if full_key not in _PLANS:
        _PLANS[full_key] = build()
    return _PLANS[full_key]


def default_syslog_year() -> int:
    """Syslog lines carry no year; by default they are read in the current UTC year."""
    return datetime.now(timezone.utc).year


def _with(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns in one new projection."""
    return df.withColumns(columns)


def _canonical(text: Column, order: list[str]) -> Column:
    """Try the patterns of ``order`` in turn; the first that matches rewrites the line.

    Each ``regexp_replace`` takes the previous one's output: a canonical
    string starts with a space, which no pattern accepts, so once a pattern
    has matched the later ones pass the string through untouched. Each
    pattern also swallows the rest of the line so that only its groups remain.
    """
    out = text
    for fmt in order:
        out = F.regexp_replace(out, JAVA_PATTERNS[fmt] + "(?s:.*)", TAGGED_LAYOUTS[fmt])
    return out


def _matched(canon: Column) -> Column:
    return F.startswith(canon, F.lit(" "))


def _code_of(canon: Column) -> Column:
    """The winning format's code, from the tag after the marker; NULL when nothing matched."""
    return F.when(_matched(canon), F.ascii(F.substring(canon, 2, 1)) - F.lit(ord("A") - 1))


def _name_of(code: Column) -> Column:
    return F.try_element_at(F.array(*[F.lit(fmt) for fmt in LAYOUTS]), code)


def _is(code: Column, fmt: str) -> Column:
    return code == F.lit(FORMAT_CODES[fmt])


def _rest(s: Column, start: int) -> Column:
    return F.substr(s, F.lit(start))


def _number(text: Column, type_name: str) -> Column:
    """Digits (any Unicode decimal digits) to a number; NULL when it does not fit."""
    return timeparse.ascii_digits(text).try_cast(type_name)


def _el(arr: Column, idx: int) -> Column:
    return F.try_element_at(arr, F.lit(idx))


def _split(s: Column, sep: str, limit: int) -> Column:
    """``s`` split on a literal one-character separator into at most ``limit`` parts."""
    return F.split(s, "\\" + sep if sep in "]|" else sep, limit)


def _case(fmt: Column, values: dict[str, Column]) -> Column:
    out = None
    for name, value in values.items():
        out = (F if out is None else out).when(_is(fmt, name), value)
    return out


# Where each system layout's space-separated part starts in the canonical
# string (after the marker, the tag and any fixed-width time), and how many
# parts a split there yields; the last part keeps the rest of the line.
_SYSTEM_SPLIT = {
    "apache_error": (BODY, 2),  # level | time]message
    "syslog": (BODY, 4),  # host | service | pid | time]message
    "zookeeper": (BODY + 19, 2),  # level | source<LF>message
    "hadoop": (BODY + 19, 3),  # level | class | message
    "openstack": (BODY + 19, 4),  # pid | level | module | message
    "spark": (BODY + 17, 2),  # level | source:message
    "windows": (BODY + 19, 3),  # level | component | message
    "hdfs": (BODY + 12, 3),  # pid | level | source:message
}

# The second split, of one part of the first, for layouts that need it.
_SYSTEM_SECOND = {
    "apache_error": (2, "]"),
    "syslog": (4, "]"),
    "zookeeper": (2, "\n"),
    "spark": (2, ":"),
    "hdfs": (3, ":"),
}


def _system_components(canon: Column, fmt: Column, parts: Column, year: Column) -> dict[str, Column]:
    """Per field, the winning layout's value; fixed-width times come straight from the canonical string."""
    by_format = {
        "apache_error": timeparse.apache_error_components(parts),
        "syslog": timeparse.syslog_components(parts, year),
        "zookeeper": timeparse.iso_components(canon, BODY),
        "hadoop": timeparse.iso_components(canon, BODY),
        "openstack": timeparse.iso_components(canon, BODY),
        "spark": timeparse.short_slashed_components(canon, BODY),
        "windows": timeparse.iso_components(canon, BODY),
        "hdfs": timeparse.short_compact_components(canon, BODY),
    }
    return {
        key: _case(fmt, {name: comps[key] for name, comps in by_format.items()})
        for key in timeparse.COMPONENTS + ("ok",)
    }


def _make_utc(prefix: str) -> Column:
    return timeparse.make_utc(*[F.col(f"{prefix}{k}") for k in timeparse.COMPONENTS])


def classify_lines(
    lines: DataFrame, syslog_year: int | None = None, system_formats: list[str] | None = SYSTEM_PARSE_ORDER
) -> DataFrame:
    """Every input row plus the parse decision.

    Added columns: ``stripped`` (the line without surrounding white space),
    ``blank``, ``code`` and ``format`` (the winning format's number and name,
    NULL when rejected or blank),
    ``kind`` (``access`` or ``system``), ``timestamp``, ``utc_offset_sec``, and
    ``p``, ``q``, ``r``: the winning canonical string split into its fields
    (see :func:`extract_fields`).

    ``system_formats`` may cut the system precedence list short, or be empty:
    whether a line is an access line never depends on the system patterns, and
    whether it belongs to a system format depends only on the formats before
    it, so a query about one format skips the patterns after it.

    Every intermediate is its own projection, so it is computed once and read
    by the expressions that need it; each canonical string is split once.
    """
    year = default_syslog_year() if syslog_year is None else int(syslog_year)
    order = tuple(system_formats or ())
    stages, output = _cached(("classify", order, year), lambda: _classify_plan(order, year))
    df = lines
    for stage in stages:
        df = df.withColumns(stage)
    return df.select(*lines.columns, *output)


def _classify_plan(order: tuple[str, ...], syslog_year: int) -> tuple[list[dict[str, Column]], list[Column]]:
    """The projection stages of :func:`classify_lines` and its output columns."""
    year = F.lit(syslog_year)
    stages: list[dict[str, Column]] = [{"stripped": strip_line(F.col("value"))}]

    # Access: both layouts split the same way; combined splits its tail again.
    stages.append({"acc_raw": _canonical(F.col("stripped"), ACCESS_FORMATS)})
    matched = _matched(F.col("acc_raw"))
    stages.append(
        {
            "acc_fmt": _code_of(F.col("acc_raw")),
            "acc_p": F.when(matched, _split(_rest(F.col("acc_raw"), BODY), " ", 6)),
        }
    )
    combined = _is(F.col("acc_fmt"), "nginx_combined")
    stages.append({"acc_q": F.when(combined, _split(_el(F.col("acc_p"), 6), "]", 2))})
    stages.append(
        {
            "acc_r": F.when(combined, _split(_el(F.col("acc_q"), 2), '"', 2)),
            "acc_time_parts": timeparse.access_time_parts(
                F.when(combined, _el(F.col("acc_q"), 1)).otherwise(_el(F.col("acc_p"), 6))
            ),
        }
    )
    stages.append({f"a_{k}": v for k, v in timeparse.access_components(F.col("acc_time_parts")).items()})
    # An offset of 24 hours or more is no offset at all: the time is invalid.
    stages.append(
        {"a_local": F.when(F.col("acc_time_parts").isNotNull() & F.col("a_off").isNotNull(), _make_utc("a_"))}
    )
    stages.append(
        {
            "access_time": F.when(
                F.col("a_local").isNotNull(),
                F.struct(
                    F.timestamp_seconds(F.unix_seconds(F.col("a_local")) - F.col("a_off")).alias("ts"),
                    F.col("a_off").alias("offset"),
                ),
            )
        }
    )

    # System: only for lines that are not access lines.
    # One projection per pattern: a line already rewritten by an earlier
    # pattern skips the later ones instead of running them to no effect.
    stages.append({"sys_raw": F.when(F.col("access_time").isNull(), F.col("stripped"))})
    for fmt in order:
        attempt = F.regexp_replace(F.col("sys_raw"), JAVA_PATTERNS[fmt] + "(?s:.*)", TAGGED_LAYOUTS[fmt])
        stages.append({"sys_raw": F.when(_matched(F.col("sys_raw")), F.col("sys_raw")).otherwise(attempt)})
    if not order:
        stages.append({"sys_raw": F.lit(None).cast("string")})
    stages.append({"sys_fmt": _code_of(F.col("sys_raw"))})
    fmt = F.col("sys_fmt")
    stages.append(
        {
            "sys_p": _case(
                fmt,
                {name: _split(_rest(F.col("sys_raw"), start), " ", n) for name, (start, n) in _SYSTEM_SPLIT.items()},
            )
        }
    )
    stages.append(
        {
            "sys_q": _case(
                fmt, {name: _split(_el(F.col("sys_p"), i), sep, 2) for name, (i, sep) in _SYSTEM_SECOND.items()}
            )
        }
    )
    stages.append(
        {
            "sys_time_parts": F.when(
                _is(fmt, "apache_error"), timeparse.apache_error_time_parts(_el(F.col("sys_q"), 1))
            ).when(_is(fmt, "syslog"), timeparse.syslog_time_parts(_el(F.col("sys_q"), 1)))
        }
    )
    components = _system_components(F.col("sys_raw"), fmt, F.col("sys_time_parts"), year)
    stages.append({f"s_{k}": components[k] for k in ("y", "mo", "d")})
    stages.append({f"s_{k}": components[k] for k in ("h", "mi", "s", "ok")})
    stages.append({"system_time": F.when(F.col("s_ok"), _make_utc("s_"))})

    is_access = F.col("access_time").isNotNull()
    is_system = F.col("system_time").isNotNull()
    stages.append({"code": F.when(is_access, F.col("acc_fmt")).when(is_system, F.col("sys_fmt"))})
    output = [
        F.col("stripped"),
        is_blank(F.col("stripped")).alias("blank"),
        F.col("code"),
        _name_of(F.col("code")).alias("format"),
        F.when(is_access, F.lit(ACCESS)).when(is_system, F.lit(SYSTEM)).alias("kind"),
        F.when(is_access, F.col("access_time.ts")).otherwise(F.col("system_time")).alias("timestamp"),
        F.when(is_access, F.col("access_time.offset")).alias("utc_offset_sec"),
        F.when(is_access, F.col("acc_p")).when(is_system, F.col("sys_p")).alias("p"),
        F.when(is_access, F.col("acc_q")).when(is_system, F.col("sys_q")).alias("q"),
        F.when(is_access, F.col("acc_r")).alias("r"),
    ]
    return stages, output


def _access_fields(p: Column, q: Column, r: Column, fmt: Column) -> dict[str, Column]:
    combined = _is(fmt, "nginx_combined")
    return {
        "status": _number(_el(p, 1), "int"),
        "size": _number(_el(p, 2), "bigint"),
        "ip": _el(p, 3),
        "method": _el(p, 4),
        "path": _el(p, 5),
        "referer": F.when(combined, _el(r, 1)),
        "user_agent": F.when(combined, _el(r, 2)),
    }


def _system_fields(p: Column, q: Column, fmt: Column) -> dict[str, Column]:
    return {
        "level": _case(
            fmt,
            {
                "apache_error": _el(p, 1),
                "syslog": levels.infer_level(_el(q, 2)),
                "zookeeper": levels.fold_level(_el(p, 1)),
                "hadoop": levels.fold_level(_el(p, 1)),
                "openstack": levels.fold_level(_el(p, 2)),
                "spark": levels.fold_level(_el(p, 1)),
                "windows": levels.fold_level(_el(p, 1)),
                "hdfs": levels.fold_level(_el(p, 2)),
            },
        ),
        "source": _case(
            fmt,
            {
                "apache_error": F.lit("apache"),
                "syslog": _el(p, 2),
                "zookeeper": levels.before_colon(_el(q, 1)),
                "hadoop": levels.short_source(_el(p, 2)),
                "openstack": levels.short_source(_el(p, 3)),
                "spark": levels.short_source(_el(q, 1)),
                "windows": _el(p, 2),
                "hdfs": levels.short_source(_el(q, 1)),
            },
        ),
        "message": _case(
            fmt,
            {
                "apache_error": _el(q, 2),
                "syslog": _el(q, 2),
                "zookeeper": _el(q, 2),
                "hadoop": _el(p, 3),
                "openstack": _el(p, 4),
                "spark": _el(q, 2),
                "windows": _el(p, 3),
                "hdfs": _el(q, 2),
            },
        ),
        "hostname": F.when(_is(fmt, "syslog"), _el(p, 1)),
        "pid": _number(
            _case(
                fmt,
                {
                    "syslog": F.nullif(_el(p, 3), F.lit("")),
                    "openstack": _el(p, 1),
                    "hdfs": _el(p, 1),
                },
            ),
            "bigint",
        ),
    }


def rows_where(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """``columns`` of the rows where ``condition`` holds, emitted by a generator.

    A plain filter on a classified column would be pushed down through the
    classification stages and copy every pattern into the filter; rows that
    come out of ``inline`` are selected after the columns are computed once.
    """
    # A NULL array yields no rows and costs nothing for rows that fail.
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def extract_fields(
    classified: DataFrame,
    keep: list[str] | tuple[str, ...] = (),
    all_rows: bool = False,
    extra: list[Column] | None = None,
) -> DataFrame:
    """Accepted rows of :func:`classify_lines` with all typed columns.

    With ``all_rows`` rejected and blank lines come out too, with NULL
    fields; ``extra`` adds columns computed from the classified row.
    """
    stages, out = _cached(("extract",), _extract_plan)
    df = classified
    for stage in stages:
        df = df.withColumns(stage)
    keep_cols = [F.col(k) for k in keep] + list(extra or [])
    condition = F.lit(True) if all_rows else F.col("format").isNotNull()
    return rows_where(df, condition, out + keep_cols)


# Typed fields are computed a few at a time, each group in its own
# projection, so that no generated method grows past what the JVM compiles.
_FIELD_GROUPS = [
    ["status", "size", "ip", "method", "path", "referer", "user_agent"],
    ["level", "source"],
    ["message", "hostname", "pid"],
]


def _extract_plan() -> tuple[list[dict[str, Column]], list[Column]]:
    p, q, r = F.col("p"), F.col("q"), F.col("r")
    fmt = F.col("code")
    is_access = F.col("kind") == ACCESS
    is_system = F.col("kind") == SYSTEM
    fields = {k: F.when(is_access, v) for k, v in _access_fields(p, q, r, fmt).items()}
    fields.update({k: F.when(is_system, v) for k, v in _system_fields(p, q, fmt).items()})
    stages = [
        {f"f_{name}": fields[name].cast(schemas.PARSED[name].dataType) for name in group}
        for group in _FIELD_GROUPS
    ]
    typed = {name for group in _FIELD_GROUPS for name in group}
    out = [
        (F.col(f"f_{name}") if name in typed else F.col(name)).alias(name) for name in schemas.PARSED_COLUMNS
    ]
    return stages, out


def parse_logs(
    lines: DataFrame,
    syslog_year: int | None = None,
    keep: list[str] | tuple[str, ...] = (),
    system_formats: list[str] | None = SYSTEM_PARSE_ORDER,
) -> DataFrame:
    """Mixed-format lines to one typed row per accepted line.

    ``format`` names the winning format and ``kind`` is ``access`` or
    ``system``; columns the kind lacks are NULL. Blank and rejected lines give
    no row. ``keep`` carries extra input columns through unchanged.
    """
    return extract_fields(classify_lines(lines, syslog_year, system_formats), keep)


def parse_format(lines: DataFrame, fmt: str, syslog_year: int | None = None) -> DataFrame:
    """Rows whose winning format is ``fmt``, with that format's columns."""
    if fmt not in JAVA_PATTERNS:
        raise ValueError(f"unknown log format {fmt!r}")
    upto = [] if fmt in ACCESS_FORMATS else SYSTEM_PARSE_ORDER[: SYSTEM_PARSE_ORDER.index(fmt) + 1]
    parsed = parse_logs(lines, syslog_year, system_formats=upto).filter(F.col("format") == fmt)
    return parsed.select(*(ACCESS_OUTPUT if fmt in ACCESS_FORMATS else SYSTEM_OUTPUT))


def parsed_access_rows(lines: DataFrame, syslog_year: int | None = None) -> DataFrame:
    """Accepted access lines in the access layout, plus ``format``."""
    parsed = parse_logs(lines, syslog_year, system_formats=[]).filter(F.col("kind") == ACCESS)
    return parsed.select(*ACCESS_OUTPUT, "format")


def parsed_system_rows(lines: DataFrame, syslog_year: int | None = None) -> DataFrame:
    """Accepted system lines in the system layout, plus ``format``."""
    parsed = parse_logs(lines, syslog_year).filter(F.col("kind") == SYSTEM)
    return parsed.select(*SYSTEM_OUTPUT, "format")


def parse_stats(lines: DataFrame, syslog_year: int | None = None) -> DataFrame:
    """Per file: lines parsed as access, as system, and non-blank lines rejected.

    A grouped count with map-side partial aggregation, so a hot file costs
    one row per task before the shuffle.
    """
    classified = classify_lines(lines, syslog_year)
    return classified.groupBy("file").agg(
        F.count_if(F.col("kind") == ACCESS).alias("access_lines"),
        F.count_if(F.col("kind") == SYSTEM).alias("system_lines"),
        F.count_if(~F.col("blank") & F.col("format").isNull()).alias("failed_lines"),
    )


def rejected_lines(lines: DataFrame, syslog_year: int | None = None) -> DataFrame:
    """Non-blank lines that no format accepts, with their original text."""
    classified = classify_lines(lines, syslog_year)
    rejected = ~F.col("blank") & F.col("format").isNull()
    return rows_where(classified, rejected, [F.col("file"), F.col("line_no"), F.col("value")])


def _first_match(text: Column, order: list[str]) -> Column:
    chain = None
    for fmt in order:
        chain = (F if chain is None else chain).when(text.rlike(JAVA_PATTERNS[fmt]), F.lit(fmt))
    return chain


def detect_format(lines: DataFrame) -> DataFrame:
    """Per file, the format of its first line (lowest ``line_no``) matching any pattern.

    Times are not checked. Files whose lines all fail, or are blank, get NULL.
    The minimum of ``(line_no, format)`` is a partial aggregate, so no file's
    lines are ever gathered in one place.
    """
    stripped = lines.select("file", "line_no", strip_line(F.col("value")).alias("stripped"))
    named = stripped.select(
        "file", "line_no", _first_match(F.col("stripped"), DETECT_ORDER).alias("detected")
    )
    first = named.groupBy("file").agg(
        F.min(F.when(F.col("detected").isNotNull(), F.struct("line_no", "detected"))).alias("first")
    )
    return first.select("file", F.col("first.detected").alias("format"))
