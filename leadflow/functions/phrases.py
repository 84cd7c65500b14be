"""Phrase lists that classify adverts, businesses and replies.

Every phrase matches as a substring of lower-cased text, so "unwanted" shows
intent and "Christopher" reads as an opt-out.  The lists are data: jobs take
them as parameters and these are the defaults.
"""

# Wording that shows a customer wants a job done.
INTENT = [
    "needed", "wanted", "looking for", "need someone", "anyone recommend", "can someone",
    "help needed", "require a", "seeking", "asap", "urgently need", "need a quote", "get quotes",
    "collection needed", "clearance needed", "removal needed", "someone to take", "who can",
    "does anyone know",
]

# Wording of a trader advertising a service.
TRADE = [
    "we offer", "we provide", "call us", "our service", "fully licensed", "professional service",
    "from £", "£20ph", "£30ph", "we are a", "licensed waste", "waste carrier", "established",
    "years experience", "same day service", "free quotes", "insured", "licensed company", "call now",
    "contact us", "we cover", "we operate",
]

# Trade wording tested against an advert title alone.
ADS_TITLE = [
    "we offer", "we provide", "call us", "our service", "fully licensed", "professional service",
    "£20ph", "from £",
]

# Trade wording tested against title and description together.
ADS_TEXT = [
    "we offer", "call now", "from £", "licensed waste", "professional service", "we provide",
    "our team", "we cover",
]

# The four urgency lists of the customer-advert profiles.
URGENCY_A = ["urgent", "asap", "immediately", "today"]
URGENCY_B = ["urgent", "asap", "today", "immediately", "same day", "quickly"]
URGENCY_C = ["urgent", "asap", "today", "quickly"]
URGENCY_D = ["urgent", "asap", "today"]

# Wording that shows a business holds a waste licence.
LICENCE = ["licensed", "licence", "waste carrier", "cbdu", "registered", "insured"]

# Wording of a reply that asks to stop contact.
OPT_OUT = [
    "stop", "unsubscribe", "remove me", "remove my", "not interested", "don't contact",
    "do not contact", "leave me alone", "no thanks", "no thank you", "please stop", "opt out",
    "opt-out",
]

# Site-wide placeholder phone numbers that belong to no lead.
PLACEHOLDER_PHONES = ["07700 900000"]
