"""Line patterns of the ten supported log formats.

The patterns are written in the familiar Python/PCRE spelling and converted
for Java's regex engine by :func:`java_regex`: each is anchored at the start
only (text after a record is ignored), ``\\d``, ``\\w`` and ``\\s`` are
Unicode-aware, and ``.`` stops only at ``\\n``.
"""

from __future__ import annotations

# Line patterns, one per format; the groups are listed beside each one.
NGINX_COMBINED = (  # ip, time, method, path, status, size, referer, user_agent
    r'(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) (\S+) \S+" (\d{3}) (\d+) "([^"]*)" "([^"]*)"'
)
APACHE_COMMON = (  # ip, time, method, path, status, size
    r'(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) (\S+) \S+" (\d{3}) (\d+)'
)
APACHE_ERROR = (  # time, level, message
    r"\[(\w+ \w+ \d+ \d+:\d+:\d+ \d+)\] \[(\w+)\] (.*)"
)
SYSLOG = (  # time, hostname, service, pid, message
    r"(\w+ +\d+ \d+:\d+:\d+) (\S+) (\S+?)(?:\[(\d+)\])?:\s+(.*)"
)
ZOOKEEPER = (  # time, level, source, message
    r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),\d{3} - (\w+)\s+\[(.+?)\]\s*-\s*(.*)"
)
HADOOP = (  # time, level, thread, class, message
    r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),\d{3} (\w+)\s+\[([^\]]+)\]\s+(\S+):\s*(.*)"
)
OPENSTACK = (  # time, pid, level, module, request id, message
    r"(?:\S+\s+)?(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\.\d+\s+(\d+)\s+(\w+)\s+(\S+)\s+"
    r"(?:\[([^\]]*)\]\s+)?(.*)"
)
SPARK = (  # time, level, source, message
    r"(\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}) (\w+)\s+([^:]+):\s*(.*)"
)
WINDOWS = (  # time, level, component, message
    r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),\s*(\w+)\s+(\w+)\s+(.*)"
)
HDFS = (  # date, time, pid, level, source, message
    r"(\d{6}) (\d{6}) (\d+) (\w+) ([^:]+):\s*(.*)"
)

ACCESS_FORMATS = ["nginx_combined", "apache_common"]

# Order in which the system formats are tried when parsing; the first
# pattern that matches decides the line.
SYSTEM_PARSE_ORDER = [
    "apache_error",
    "syslog",
    "zookeeper",
    "hadoop",
    "openstack",
    "spark",
    "windows",
    "hdfs",
]

# Order in which format detection names a file's first matching line.
DETECT_ORDER = [
    "nginx_combined",
    "apache_common",
    "apache_error",
    "syslog",
    "hdfs",
    "zookeeper",
    "hadoop",
    "spark",
    "windows",
    "openstack",
]

PATTERNS = {
    "nginx_combined": NGINX_COMBINED,
    "apache_common": APACHE_COMMON,
    "apache_error": APACHE_ERROR,
    "syslog": SYSLOG,
    "zookeeper": ZOOKEEPER,
    "hadoop": HADOOP,
    "openstack": OPENSTACK,
    "spark": SPARK,
    "windows": WINDOWS,
    "hdfs": HDFS,
}

ALL_FORMATS = ACCESS_FORMATS + SYSTEM_PARSE_ORDER

# Characters Python's str.isspace() accepts but Java's Unicode \s does not
# (the information separators U+001C to U+001F).
_EXTRA_SPACE = r"\x1c-\x1f"


def java_regex(pattern: str) -> str:
    """Anchor a pattern at the line start and make it behave like Python's re.

    ``(?U)`` turns on Unicode classes, ``(?d)`` makes ``.`` stop only at
    ``\\n``; ``\\s`` and ``\\S`` are widened to the separators that Python
    counts as white space.
    """
    converted = pattern.replace(r"\s", rf"[\s{_EXTRA_SPACE}]").replace(
        r"\S", rf"[^\s{_EXTRA_SPACE}]"
    )
    return "(?dU)^" + converted


JAVA_PATTERNS = {name: java_regex(p) for name, p in PATTERNS.items()}
