"""Words of a text: runs of anything but ASCII white space."""

from __future__ import annotations

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
FOLD = bytes.maketrans(UPPER, LOWER)


def folded_words(text: str | None) -> list[bytes]:
    """The words of `text` as UTF-8, with A-Z in lower case; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()
