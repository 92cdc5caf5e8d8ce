"""Hyperlinks of HTML pages, and URL handling.

A page is cut into comments, tags and text in one pass from left to right. Its anchors are the ``a``
elements with an ``href`` attribute, in document order; what stands in comments, scripts, styles,
titles and text areas is no markup. An anchor runs to its ``</a>``, to the next ``<a`` (which closes
it) or to the end of the page, and its text is its first direct text node: text inside child
elements, however deep, does not count. All named and numeric character references are decoded.

Pages go through Arrow to a Python function: the list of named references and the nesting of elements are
beyond the built-in expressions. Everything else here is made of those."""

from __future__ import annotations

import html as references
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+"""
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}(?:>|\Z).*?(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|</(?P<end>[a-z][^\s/>]*+)[^>]*+(?:>|\Z)"
    rf"|<(?P<start>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'][^\s]*+)?))?""")
# In attribute values a name without semicolon is no reference if a letter, digit or "=" follows.
_REFERENCE = re.compile(r"&(?:#(?:[0-9]++|x[0-9a-f]++);?|[a-z][a-z0-9]*+(?:;|(?![=a-z0-9])))", re.IGNORECASE)
#: Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Pages whose anchors are held as Python objects at once.
PACKED = 64
_ANCHORS = pa.list_(pa.struct([("position", pa.int32()), ("text", pa.string()), ("href", pa.string())]))

# Han ideographs: link texts holding one of these are kept.
CJK_CLASS = "[一-鿿]"


def _href(attributes: str) -> str | None:
    for m in _ATTRIBUTE.finditer(attributes):
        if m[1].lower() == "href":
            return _REFERENCE.sub(lambda r: references.unescape(r[0]), m[2] or m[3] or m[4] or "")
    return None


def page_anchors(page: str) -> list[dict]:
    """``position`` (from 1), ``text`` (or None) and ``href`` of a page's anchors."""
    found: list[dict] = []
    anchor, inside, open_count, reached = None, [], Counter(), 0

    def read(text: str) -> None:
        if anchor is not None and not inside and anchor["text"] is None and text:
            anchor["text"] = references.unescape(text)

    for m in _TOKEN.finditer(page):
        read(page[reached : m.start()])
        reached = m.end()
        start, end = (m["start"] or "").lower(), (m["end"] or "").lower()
        if "a" in (start, end):
            anchor, inside, open_count = None, [], Counter()
            if start and (href := _href(m["attributes"])) is not None:
                anchor = {"position": len(found) + 1, "text": None, "href": href}
                found.append(anchor)
        elif anchor is not None and start and start not in VOID:
            inside.append(start)
            open_count[start] += 1
        elif anchor is not None and open_count[end]:
            while (closed := inside.pop()) != end:
                open_count[closed] -= 1
            open_count[end] -= 1
    read(page[reached:])
    return found


def _anchor_lists(pages: pa.Array) -> pa.Array:
    """The anchors of a batch of pages. They are packed a few pages at a time: as Python objects those of
    a whole batch would take many times the room of their pages."""
    packed = [pa.array([page_anchors(p.as_py()) for p in pages[i : i + PACKED]], _ANCHORS) for i in range(0, len(pages), PACKED)]
    return pa.concat_arrays(packed) if packed else pa.array([], _ANCHORS)


def anchors(html: Column) -> Column:
    """``array<struct<position int, text string, href string>>`` of a page's anchors; empty for null."""
    of = F.arrow_udf(_anchor_lists, "array<struct<position:int,text:string,href:string>>")
    # Called non-deterministic, so that Spark doesn't copy the call into every use of its result.
    return of.asNondeterministic()(F.coalesce(html, F.lit("")))


def keep_link(text: Column, href: Column, char_class: str = CJK_CLASS) -> Column:
    """A link is kept when its text holds a character of ``char_class`` and its href is non-empty."""
    return F.coalesce(text.rlike(char_class), F.lit(False)) & (F.length(href) > 0)


def concat_url(page_url: Column, href: Column) -> Column:
    """The href itself when it contains 'http' anywhere, else the page url followed by it."""
    return F.when(href.contains("http"), href).otherwise(F.concat(page_url, href))


# RFC 3986 section 5: reference resolution. Parts of the base and of the reference.
_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
_URI = r"^(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$"


def _remove_dot_segments(path: Column) -> Column:
    """A path that starts with a slash, with its ``.`` and ``..`` segments carried out."""
    parts = F.slice(F.split(path, "/"), 2, F.greatest(F.size(F.split(path, "/")), F.lit(1)))
    kept = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part))),
    )
    folder = F.element_at(F.split(path, "/"), -1).isin(".", "..") & (F.size(kept) > 0)
    return F.concat(F.lit("/"), F.array_join(kept, "/"), F.when(folder, "/").otherwise(""))


def resolve_url(base: Column, ref: Column) -> Column:
    """Resolve ``ref`` against ``base`` as an RFC 3986 relative reference; references with a
    scheme (including ``javascript:``) stay as written."""
    b_scheme = F.regexp_extract(base, _URI, 1)
    b_auth = F.regexp_extract(base, _URI, 2)
    b_path = F.regexp_extract(base, _URI, 3)
    b_query = F.regexp_extract(base, r"^[^?#]*(\?[^#]*)", 1)
    r_auth = F.regexp_extract(ref, r"^(//[^/?#]*)", 1)
    r_path = F.regexp_extract(ref, r"^(?://[^/?#]*)?([^?#]*)", 1)
    r_tail = F.regexp_extract(ref, r"^[^?#]*(.*)$", 1)
    prefix = F.concat(b_scheme, F.lit("://"), b_auth)
    base_dir = F.when(F.length(b_path) == 0, "/").otherwise(F.regexp_extract(b_path, r"^(.*/)", 1))
    own_path = F.when(F.length(r_path) > 0, _remove_dot_segments(r_path)).otherwise("")
    return (
        F.when(ref.rlike(_SCHEME), ref)
        .when(ref.startswith("//"), F.concat(b_scheme, F.lit(":"), r_auth, own_path, r_tail))
        .when(F.length(r_path) == 0, F.concat(prefix, b_path, F.when(r_tail.startswith("?"), "").otherwise(b_query), r_tail))
        .when(r_path.startswith("/"), F.concat(prefix, _remove_dot_segments(r_path), r_tail))
        .otherwise(F.concat(prefix, _remove_dot_segments(F.concat(base_dir, r_path)), r_tail))
    )
