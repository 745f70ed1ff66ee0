"""WARC records (ISO 28500) as rows of three binary columns, built and read by column expressions.

``header`` holds the WARC fields and ``http_header`` those of the captured message, if there is one, each with
the blank line that ends it. ``payload`` is the rest. Followed by ``RECORD_END``, the three are the record.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring,
    translate,
)

RECORD_COLUMNS = ["header", "http_header", "payload"]
RECORD_END = "\r\n\r\n"

# The field in which a record names the row that it was made from.
PAGE_ID = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# The digits of base 32 as ``conv`` writes them, and as RFC 4648 does.
_CONV_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def build_response_records(
    pages: DataFrame, crawled_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """One ``response`` record for each row of ``pages(page_id, url, html)``, with the html in UTF-8 as its payload.

    Null html is an empty payload, and none is ever cut. A null url is ``about:blank``, white space in a url
    is percent-encoded, and a null id gives no ``Page-ID`` field. The record's own id follows from the row and
    the date, so repeated rows give equal records. Other columns are ignored, and an empty table stays empty.
    """
    address = coalesce(col("url").cast("string"), lit("about:blank"))
    for character in " \t\r\n":
        address = replace(address, lit(character), lit(f"%{ord(character):02X}"))
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    parts = pages.select(
        col("page_id").cast("bigint"),
        address.alias("address"),
        payload.alias("payload"),
    )
    parts = parts.withColumns(
        {
            "sha1": F.sha1("payload"),
            "http_header": format_string(_HTTP_HEADER, length("payload")).cast(
                "binary"
            ),
        }
    )
    name = sha2(concat_ws(" ", "sha1", lit(crawled_at), "address", "page_id"), 256)
    fields = {
        "WARC-Type": lit("response"),
        "WARC-Record-ID": regexp_replace(
            name, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
        ),
        "WARC-Date": lit(crawled_at),
        "WARC-Target-URI": col("address"),
        PAGE_ID: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32(col("sha1"))),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("http_header") + length("payload"),
    }
    header = concat(lit("WARC/1.1\r\n"), _format_header_fields(fields), lit(RECORD_END))
    return parts.select(header.cast("binary").alias("header"), "http_header", "payload")


def build_revisit_header(
    header: Column, http_header: Column, original: Column, sha1: Column
) -> Column:
    """What a response's ``header`` becomes if it leaves its payload to the record with the header ``original``."""
    fields = {
        "WARC-Type": lit("revisit"),
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": field(original, "WARC-Record-ID"),
        "WARC-Refers-To-Target-URI": field(original, "WARC-Target-URI"),
        "WARC-Refers-To-Date": field(original, "WARC-Date"),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32(sha1)),
        "Content-Length": length(http_header),
    }
    outdated = "|".join([*fields, "WARC-Block-Digest"])
    rest = regexp_replace(
        header.cast("string"), rf"(?i)(?<=\n)(?:{outdated}):[^\n]*\n|\r\n\z", ""
    )
    return concat(rest, _format_header_fields(fields), lit(RECORD_END)).cast("binary")


def field(header: Column, name: str) -> Column:
    """The value of a header's first field of this name, in any case; null if it has none or an empty one."""
    return nullif(
        regexp_extract(header.cast("string"), rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def base32(sha1: Column) -> Column:
    """A SHA-1 digest in hexadecimal as WARC files write it. Every ten digits make eight."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def _format_header_fields(fields: dict[str, Column]) -> Column:
    """A field whose value is null is left out."""
    return concat_ws(
        "\r\n",
        *(
            concat(lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        ),
    )
