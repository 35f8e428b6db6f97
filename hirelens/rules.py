"""Fixed rule values of the cleaning and the analyses.

These values decide results, so they are stated here once, plainly and in
their natural order. Every operator takes them as keyword arguments that
default to the values below.
"""

# Text values read as missing when they make up a whole raw field (the
# standard CSV missing-value tokens), compared exactly and untrimmed.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Values read as missing after trimming, compared exactly.
EMPTY_TOKENS = ("nan", "None", "")

# Unicode White_Space code points, stripped from both ends of text fields.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Work-mode spellings (lower-cased) and the mode each stands for.
REMOTE_TYPE_MAP = {
    "remote": "Remote",
    "fully remote": "Remote",
    "wfh": "Remote",
    "hybrid": "Hybrid",
    "partial remote": "Hybrid",
    "on-site": "On-site",
    "onsite": "On-site",
    "in office": "On-site",
    "in-person": "On-site",
}
WORK_MODES = ("Remote", "Hybrid", "On-site")

# Salary cleaning: a midpoint below HOURLY_BELOW is an hourly rate.
HOURLY_BELOW = 300.0
HOURS_PER_YEAR = 2080.0
SALARY_BOUNDS = (30000.0, 600000.0)

# Salary bands: (upper edge, label), right-closed, in order.
SALARY_BANDS = (
    (80000.0, "<$80k"),
    (110000.0, "$80-110k"),
    (140000.0, "$110-140k"),
    (170000.0, "$140-170k"),
    (210000.0, "$170-210k"),
    (280000.0, "$210-280k"),
    (999999.0, "$280k+"),
)
SALARY_BAND_LABELS = tuple(label for _, label in SALARY_BANDS)

# Skill text is split at any of these characters (a regular-expression class).
SKILL_SEPARATORS = r"[|,;/]"
MIN_SKILL_LENGTH = 2
MIN_SKILLS_REQUIRED = 1

# Requirement flags: exact skill names that set each flag.
PYTHON_SKILLS = ("Python",)
SQL_SKILLS = ("SQL",)
CLOUD_SKILLS = ("AWS", "GCP", "Azure")
LLM_SKILLS = ("LangChain", "RAG", "OpenAI API", "LLMs", "PyTorch")

# Seed skills of the AI/LLM co-occurrence analysis.
AI_SEED_SKILLS = ("LangChain", "RAG", "OpenAI API", "LLMs", "PyTorch", "Hugging Face")

# Validation: postings this many days old (or older) are stale.
STALE_AFTER_DAYS = 180
DEFAULT_AS_OF = "2025-06-30"

# Seniority levels in career order; their rank is the position (1-based).
SENIORITY_LEVELS = ("Entry Level", "Mid Level", "Senior", "Staff/Lead", "Principal")
DEFAULT_SENIORITY_RANK = 2

HIGH_GROWTH_TRENDS = ("explosive", "very_high", "high")
FRESH_POSTING_DAYS = 7

# Employer tier to hiring-tier label; anything else is OTHER_HIRING_TIER.
HIRING_TIER_MAP = {
    "FAANG+": "Elite",
    "Scale-up": "High Growth",
    "Enterprise": "Stable",
    "Mid-market": "Stable",
    "Startup": "Early Stage",
}
OTHER_HIRING_TIER = "Other"

# Audit text of the two funnel steps.
DEDUP_DETAIL = "Removed exact ID dupes + title/company/location/date combos"
INVALID_DETAIL = "Removed nulls in critical fields + postings >180 days old"

# Analyses.
RECENT_DAYS = 30
ZERO_SHARE_DIVISOR = 0.001
MIN_SKILL_SALARIES = 15
MIN_LOCATION_SALARIES = 10
TOP_PREMIUM_SKILLS = 20
TOP_SKILLS = 25
TOP_SKILLS_PER_ROLE = 8
TOP_COOCCURRING = 15
RECENT_WEEKS = 4
