"""URL canonicalization, so that equivalent forms of a URL cannot bypass a filter rule."""

import re
import unicodedata
from urllib.parse import unquote

# Browsers strip tabs and line breaks anywhere in a URL, and treat a backslash as a slash.
_BROWSER_TRANSLATION = str.maketrans("\\", "/", "\t\r\n")

_URL_PARTS = re.compile(r"://+([^/?#]*)([^?#]*)")
_PORT = re.compile(r":\d*\Z")


def canonical_address(url: str | None) -> str:
    """Return the lowercased host and path concatenated, or an empty string if the URL is null or has no ``://``.

    The host is NFKC-normalized and stripped of userinfo, port and extra dots. Both host and path are
    percent-decoded. The path starts with a slash and is stripped of repeated slashes, dot segments and each
    segment's ``;parameters``.
    """
    parts = _URL_PARTS.search((url or "").strip().translate(_BROWSER_TRANSLATION))
    if parts is None:
        return ""
    host = unicodedata.normalize(
        "NFKC", unquote(_PORT.sub("", parts[1].rpartition("@")[2]))
    )
    labels = filter(None, re.split("[.。]", host.replace("/", "")))
    return f"{'.'.join(labels)}/{_remove_dot_segments(unquote(parts[2]))}".lower()


def _remove_dot_segments(path: str) -> str:
    resolved = []
    segments = [segment.partition(";")[0] for segment in path.split("/")]
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment not in ("", "."):
            resolved.append(segment)
    return "/".join([*resolved, ""] if segments[-1] in ("", ".", "..") else resolved)
