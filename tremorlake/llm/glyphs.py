"""Normalize homoglyphs and other Unicode variants of ASCII characters."""

import unicodedata

# Cyrillic, Greek and Latin letters, dashes and dots, paired with the ASCII characters they resemble.
_HOMOGLYPH_ROWS = (
    ("АВЕЅІЈКМНОРСТУХ", "ABESIJKMHOPCTYX"),
    ("аеѕіјкорсухԁһԛԝ", "aesijkopcyxdhqw"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"),
    ("αικνορυ", "aikvopu"),
    ("ıɑɡ", "iag"),
    ("‐‒–—−", "-----"),
    ("。·", ".."),
)
_HOMOGLYPHS = dict(pair for row in _HOMOGLYPH_ROWS for pair in zip(*row, strict=True))


def plain_form(char: str) -> str:
    """Return the ASCII equivalent of `char`, or `char` itself if it has none.

    Handles homoglyphs, digits from any script, and styled forms such as full-width, circled or
    mathematical letters. Invisible format characters map to an empty string. Accents are preserved.
    """
    category = unicodedata.category(char)
    if category == "Cf":
        return ""
    if category == "Nd":
        return str(unicodedata.digit(char))
    normalized = "".join(
        _HOMOGLYPHS.get(part, part) for part in unicodedata.normalize("NFKC", char)
    )
    return normalized if normalized.isascii() else char
