"""Domain constants: action codes, age bands and interaction types.

These values define the metrics (which actions are clicks or exposures, which
ages form a demographic cell), so they are kept together in one place and
passed to operators as defaults that callers can override.
"""

# Action codes of the client log.
CLICK = "0X8A02"            # a click on an article
RATE_EXPOSURE = "0X8A01"    # an exposure counted in click rates
LABEL_EXPOSURE = "0X8A05"   # an exposure that yields negative labels
SHARE = "0X8A07"            # a share, kept at ingest but unused later
DISLIKE = "0X8A09"          # a dislike, kept at ingest but unused later

# The five action codes kept when the hourly log is enriched.
INGEST_CODES = (RATE_EXPOSURE, CLICK, LABEL_EXPOSURE, SHARE, DISLIKE)

# Inclusive age bands (label, lowest age, highest age) in ascending order.
AGE_BANDS = (
    ("1-11", 1, 11),
    ("12-15", 12, 15),
    ("16-18", 16, 18),
    ("19-23", 19, 23),
    ("24-30", 24, 30),
    ("31-40", 31, 40),
    ("41-50", 41, 50),
)
AGE_BAND_LABELS = tuple(b[0] for b in AGE_BANDS)

# Bands that form rate cells; ages 1-11 never get a rate.
RATE_AGE_BANDS = AGE_BAND_LABELS[1:]

# Genders that form rate cells: 1 male, 2 female.
RATE_GENDERS = (1, 2)

# City levels reported in audience breakdowns.
CITY_LEVELS = (1, 2, 3, 4, 5)

# Interaction types.
LIKE = 1
COMMENT = 2

# Item tag levels.
TAG_LEVEL_CHANNEL = 16
TAG_LEVEL_SUBCHANNEL = 17
TAG_LEVELS_KEYWORD = (1, 2, 3)

# Channel catalog levels.
CATALOG_CHANNEL = 1
CATALOG_SUBCHANNEL = 2

# Default run day used by jobs when none is given.
DEFAULT_DAY = 20240315
