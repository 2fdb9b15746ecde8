"""Default rules and labelled URLs for the URL filter, used when the data directory does not provide its own.

The labelled URLs are synthetic: blocked hosts contain a word from common blocklist categories, and allowed hosts use
benign or random words. Both classes share subdomains, domain suffixes and paths, so only the words distinguish them.
"""

from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession

from ironferry.llm.tables import SCHEMAS
from ironferry.sql import constant_table

# (host, path prefix, verdict)
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
BLOCKED_WORDS = """
    ads adserver adult affiliate banner bet bets betting bonus cams casino cheap click crack escort gamble jackpot
    keygen loans lottery malware nude payday pharma phish pills poker popup porn prize replica roulette scam sexy slots
    spam torrent track tracker viagra warez win xxx""".split()
BENIGN_WORDS = """
    academy archive arts bakery books chronicle city college cooking council daily education energy family forum garden
    health heritage history institute journal kitchen learning library museum music nation nature news northern open
    reading recipes research science school station theatre thinking travel university weather wiki""".split()
SUBDOMAINS = ["", "www.", "m.", "blog.", "shop."]
DOMAIN_SUFFIXES = [
    "example.com",
    "example.net",
    "example.org",
    "test",
    "invalid",
    "example",
    "example.edu",
]
PATHS = [
    "",
    "/",
    "/about",
    "/index.html",
    "/de/{}/",
    "/en/{}",
    "/es/{}",
    "/fr/{}.html",
    "/p/{}",
]
URLS_PER_WORD = 8
ALLOWED_PER_BLOCKED = 3


def labelled_urls(spark: SparkSession) -> DataFrame:
    """Generate deterministic synthetic ``(url, blocked)`` rows."""
    rng = Random(0)

    def generate_benign_word() -> str:
        return rng.choice(
            [rng.choice(BENIGN_WORDS), "".join(rng.choices(ascii_lowercase, k=5))]
        )

    def generate_url(word: str) -> str:
        site_name = rng.choice(["-", ""]).join(
            rng.sample([word, generate_benign_word()], 2)
        )
        path = rng.choice(PATHS).format(rng.randrange(10_000))
        return f"https://{rng.choice(SUBDOMAINS)}{site_name}.{rng.choice(DOMAIN_SUFFIXES)}{path}"

    rows = [
        {"url": generate_url(word), "blocked": True}
        for word in BLOCKED_WORDS * URLS_PER_WORD
    ]
    rows += [
        {"url": generate_url(generate_benign_word()), "blocked": False}
        for _ in range(len(rows) * ALLOWED_PER_BLOCKED)
    ]
    return constant_table(spark, rows, SCHEMAS["url_labels"])


def default_rules(spark: SparkSession) -> DataFrame:
    return constant_table(
        spark,
        (dict(zip(("host", "path", "verdict"), rule)) for rule in RULES),
        SCHEMAS["url_rules"],
    )
