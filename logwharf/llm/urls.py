"""Column expressions for parsing URLs, resolving links, and extracting redirects and canonical links from HTML."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from logwharf.llm.columns import let

# Captures the host, path and query after the first "://".
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"

# Also matches comments, scripts and styles so that tags inside them are skipped.
_LINK_TAGS = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)|((?:link|meta)\s[^<>]*+))"
_REFRESH_TARGET = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group)


def extract_host(url: Column) -> Column:
    """Extract the host (from the first ``://`` to ``/``, ``?`` or ``#``) and lowercase A-Z. Empty if absent."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL to ``://``, host, path and query, dropping the scheme and fragment. Null if it lacks ``://``."""
    return F.when(
        url.contains("://"),
        F.concat(
            F.lit("://"),
            extract_host(url),
            extract_path(url),
            _extract_url_part(url, 3),
        ),
    )


def resolve_link(base_url: Column, link: Column) -> Column:
    """Resolve a link against ``base_url`` to a normalized URL, or null if it has none (e.g. ``mailto:``)."""
    site_root = F.concat(F.lit("://"), extract_host(base_url))
    path = extract_path(base_url)
    base_dir = F.concat(F.regexp_extract(path, r"(?s)^(.*)/", 1), F.lit("/"))
    prefix = (
        F.when(link.rlike(f"{_SCHEME}//"), F.lit(""))
        .when(link.rlike(_SCHEME), F.lit(None))
        .when(link.startswith("//"), F.lit(":"))
        .when(link.startswith("/"), site_root)
        .when(link.startswith("?"), F.concat(site_root, path))
        .when(link.startswith("#") | (link == ""), normalize_url(base_url))
        .otherwise(F.concat(site_root, base_dir))
    )

    def normalize_resolved_url(url: Column) -> Column:
        return F.when(
            url.isNotNull(),
            F.concat(
                F.lit("://"),
                extract_host(url),
                _remove_dot_segments(extract_path(url)),
                _extract_url_part(url, 3),
            ),
        )

    return let(F.concat(prefix, link), normalize_resolved_url)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in a path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_extract(acc, r"(?s)^(.*)/", 1)
        return (
            F.when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit("/[^/]*"), 0
    )
    return F.aggregate(segments, F.lit(""), apply_segment)


def extract_alias_targets(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.rlike("(?i)^meta") & (
            F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        raw_target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh,
            F.regexp_extract(_extract_attribute(tag, "content"), _REFRESH_TARGET, 1),
        )
        return F.replace(
            F.btrim(raw_target, F.lit(" \t\r\n")), F.lit("&amp;"), F.lit("&")
        )

    tags = F.array_remove(F.regexp_extract_all(html, F.lit(_LINK_TAGS), 2), "")
    return F.filter(F.transform(tags, extract_target), lambda link: link != "")


def _extract_attribute(tag: Column, name: str) -> Column:
    """Extract a double-quoted, single-quoted or unquoted attribute value. Empty if the attribute is missing."""
    value_pattern = r"""((?<=")[^"]*|(?<=')[^']*|\S*)"""
    return F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*["']?{value_pattern}""", 1)
