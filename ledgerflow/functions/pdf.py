"""Minimal PDF content streams as column expressions.

Reading takes the first ``stream``/``endstream`` section of the file (LF line
ends only, uncompressed) and the strings of its ``(...) Tj`` operations.
Writing produces a one-page PDF 1.4 file with one uncompressed Latin-1
content stream and an exact cross-reference table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS, strip

LATIN_1 = "ISO-8859-1"

# First content stream: 'stream' LF ... LF 'endstream' (dot matches LF).
STREAM_PATTERN = r"(?s)stream\n(.+?)\nendstream"
# A shown string: '(' text ')' then optional white space and 'Tj'; the text
# stays on one line (only LF ends a line) and has at least one character, so a
# blank line, drawn as '()', shows nothing.
SHOW_PATTERN = r"(?d)\((.+?)\)" + WS + r"*Tj"

# Text layout of a rendered page (points): left margin, first baseline, line step, size.
PAGE_X, PAGE_TOP, LINE_STEP, FONT_SIZE = 50, 750, 14, 10
MAX_LINES = 51  # baselines 750, 736, ..., 50 fit on a 792 pt page


def unescape(s: Column) -> Column:
    """Text of a PDF string: a backslash before a backslash or bracket is dropped, in one pass from the left."""
    return F.regexp_replace(s, r"\\([\\()])", "$1")


def escape(s: Column) -> Column:
    s = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    s = F.replace(s, F.lit("("), F.lit("\\("))
    return F.replace(s, F.lit(")"), F.lit("\\)"))


def content_stream(content: Column) -> Column:
    """Text of the first content stream, '' when there is none."""
    return F.regexp_extract(F.decode(content, LATIN_1), STREAM_PATTERN, 1)


def shown_strings(content: Column) -> Column:
    """Raw (still escaped) strings of the Tj operations, in order."""
    return F.regexp_extract_all(content_stream(content), F.lit(SHOW_PATTERN), F.lit(1))


def document_lines(content: Column) -> Column:
    """array<string>: the shown strings, unescaped and stripped."""
    return F.transform(shown_strings(content), lambda s: strip(unescape(s)))


# Fixed objects of a rendered document; object 4 (the content stream) is built per row.
_HEADER = "%PDF-1.4\n"
_OBJ1 = "1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj\n"
_OBJ2 = "2 0 obj\n<< /Type /Pages /Kids [3 0 R] /Count 1 >>\nendobj\n"
_OBJ3 = ("3 0 obj\n<< /Type /Page /Parent 2 0 R /MediaBox [0 0 612 792] /Contents 4 0 R "
         "/Resources << /Font << /F1 5 0 R >> >> >>\nendobj\n")
_OBJ5 = "5 0 obj\n<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica >>\nendobj\n"


def render_pdf(lines: Column) -> Column:
    """struct<content binary, truncated boolean> for an array of text lines.

    Only the first ``MAX_LINES`` lines fit on the page; the rest are dropped
    and ``truncated`` is set. All text is Latin-1, so characters are bytes and
    string lengths give the byte offsets of the cross-reference table.
    """
    kept = F.slice(lines, 1, MAX_LINES)
    ops = F.transform(
        kept,
        lambda x, i: F.concat(
            F.lit(f"1 0 0 1 {PAGE_X} "),
            (F.lit(PAGE_TOP) - F.lit(LINE_STEP) * i).cast("string"),
            F.lit(" Tm\n("),
            escape(F.coalesce(x, F.lit(""))),
            F.lit(") Tj"),
        ),
    )
    body = F.concat(
        F.lit(f"BT\n/F1 {FONT_SIZE} Tf\n"),
        F.array_join(ops, "\n"),
        F.when(F.size(ops) > 0, F.lit("\n")).otherwise(F.lit("")),
        F.lit("ET"),
    )
    obj4 = F.concat(
        F.lit("4 0 obj\n<< /Length "), F.length(body).cast("string"),
        F.lit(" >>\nstream\n"), body, F.lit("\nendstream\nendobj\n"),
    )
    off1 = len(_HEADER)
    off2 = off1 + len(_OBJ1)
    off3 = off2 + len(_OBJ2)
    off4 = off3 + len(_OBJ3)
    off5 = F.lit(off4) + F.length(obj4)
    xref_at = off5 + F.lit(len(_OBJ5))

    def entry(off):
        return F.format_string("%010d 00000 n \n", off)

    doc = F.concat(
        F.lit(_HEADER + _OBJ1 + _OBJ2 + _OBJ3), obj4, F.lit(_OBJ5),
        F.lit("xref\n0 6\n0000000000 65535 f \n"),
        entry(F.lit(off1)), entry(F.lit(off2)), entry(F.lit(off3)), entry(F.lit(off4)), entry(off5),
        F.lit("trailer\n<< /Size 6 /Root 1 0 R >>\nstartxref\n"),
        xref_at.cast("string"), F.lit("\n%%EOF\n"),
    )
    return F.struct(
        F.encode(doc, LATIN_1).alias("content"),
        (F.size(lines) > MAX_LINES).alias("truncated"),
    )
