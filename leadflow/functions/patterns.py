"""Field patterns used to pull lead fields out of captured HTML.

They are Java regular expressions run by Spark's ``regexp_extract``; the
leftmost match in the whole page wins.  Prefix ``(?U)`` makes ``\\s``, ``\\w``,
``\\d`` and ``\\b`` Unicode-aware, matching how the scrapers read text.
"""

from __future__ import annotations

U = "(?U)"

# Headings: padded, plain, and a 3-100 character business name.
H1_PAD = r"<h1[^>]*>\s*([^<]+)\s*</h1>"
H1 = r"<h1[^>]*>([^<]+)</h1>"
H1_NAME = r"<h1[^>]*>([^<]{3,100})</h1>"

# A JSON string member and a text node after a class attribute.
def key(name: str, quantifier: str = "+") -> str:
    return r'"' + name + r'"\s*:\s*"([^"]' + quantifier + r')"'


def css_class(name: str, quantifier: str = "+") -> str:
    return r'class="[^"]*' + name + r'[^"]*"[^>]*>\s*([^<]' + quantifier + r")"


# Microdata, post bodies, directory fields.
PROP_DESC = r'itemprop="description"[^>]*>\s*([^<]{20,})'
PROP_ADDR = r'itemprop="address"[^>]*>([^<]{5,100})'
POST_BODY = r'class="[^"]*post[^"]*body[^"]*"[^>]*>([\s\S]{20,200}?)</div>'
BASED_IN = r"Based in[^<]*<[^>]+>([^<]{3,60})"
SITE = r'"website"\s*:\s*"(https?://[^"]{5,100})"'
OFF_SITE = r'"url"\s*:\s*"(https?://(?!www\.yell)[^"]{5,100})"'
RATING = r'"ratingValue"\s*:\s*"?([\d.]+)"?'
REVIEWS = r'"reviewCount"\s*:\s*(\d+)'
SELLER_NAME_CLASS = r'class="[^"]*seller[^"]*name[^"]*"[^>]*>\s*([^<]+)'
DATETIME_ATTR = r'datetime="([^"]+)"'

# Contacts.  EMAIL keeps every domain label, ending in a label of letters.
POSTCODE = r"\b([A-Z]{1,2}\d{1,2}[A-Z]?\s?\d[A-Z]{2})\b"
EMAIL = r"[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[a-z]{2,}"
PH_ANY = r"(\+44[\d\s\-]{9,}|07[\d\s\-]{9,}|0[\d\s\-]{10,})"
PH_UK = r"(07[\d\s]{9,}|0[\d\s]{10,})"
PH_MOB = r"(07[\d\s]{9,})"
PH_MOB3 = r"(07\d[\d\s]{8,})"
PH_TRADE = r"(0[12378]\d[\d\s]{8,14})"
PH_TEL = r'href="tel:([^"]+)"'
PH_TEL_LOOSE = r"tel:([0-9\s+]{10,15})"
