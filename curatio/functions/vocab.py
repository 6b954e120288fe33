"""Fixed vocabularies of the study: region codes, the genre allow-list, the platform owner."""

from __future__ import annotations

# Owner name of platform-curated (algorithmic) playlists, compared lower-cased
# with trailing spaces removed.
PLATFORM_OWNER = "spotify"

# ISO 3166-1 alpha-2 codes of the 54 African UN member states except Eswatini (SZ),
# plus 'NAM', the alpha-3 spelling of Namibia that appears in the country list.
AFRICAN_CODES = (
    "AO", "BF", "BI", "BJ", "BW", "CD", "CF", "CG", "CI", "CM", "CV", "DJ", "DZ", "EG",
    "ER", "ET", "GA", "GH", "GM", "GN", "GQ", "GW", "KE", "KM", "LR", "LS", "LY", "MA",
    "MG", "ML", "MR", "MU", "MW", "MZ", "NA", "NE", "NG", "RW", "SC", "SD", "SL", "SN",
    "SO", "SS", "ST", "TD", "TG", "TN", "TZ", "UG", "ZA", "ZM", "ZW",
    "NAM",
)

# The 57 regional genres analysed by the genre statistics (lower-case, accents kept).
ALLOWED_GENRES = (
    "3 step", "african gospel", "afro adura", "afro house", "afro r&b", "afro soul",
    "afro tech", "afrobeat", "afrobeats", "afropiano", "afropop", "afroswing",
    "alternative r&b", "alté", "amapiano", "asakaa", "azonto", "bacardi", "bikutsi",
    "bongo", "bongo flava", "bongo piano", "christian alternative rock", "coupé décalé",
    "ethiopian jazz", "french r&b", "fújì", "gengetone", "ghanaian hip hop", "gnawa",
    "gospel", "gospel r&b", "gqom", "highlife", "hiplife", "jazz", "kizomba", "kuduro",
    "lo-fi", "lo-fi beats", "mahraganat", "maskandi", "moroccan chaabi", "moroccan pop",
    "moroccan rap", "ndombolo", "nigerian drill", "pop urbaine", "private school piano",
    "rap", "rap ivoire", "raï", "rumba congolaise", "singeli", "sufi", "traditional music",
    "tribal house",
)

# The top-genre ranking of the overview uses the allow-list without 'jazz'.
TOP_GENRES_ALLOWED = tuple(g for g in ALLOWED_GENRES if g != "jazz")

AFRICAN = "African"
NON_AFRICAN = "non_African"
ALGORITHMIC = "Algorithmic"
USER = "User"
UNKNOWN_GENRES = "Unknown"
