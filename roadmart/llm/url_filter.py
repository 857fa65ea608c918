"""Which pages to crawl or keep, judged by their URL alone.

Listed rules decide first.  Where none fits, a logistic regression on hashed
character n-grams of host and path decides; it is trained from a small table of
labelled URLs.  Scoring is column expressions only.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm.columns import unused_name

#: Lengths of the n-grams: the longer ones tell whole words apart.
SIZES = (3, 4, 5)
BUCKETS = 1 << 16
#: Share of URLs to be blocked where the model is used; training tables hold far more of them.
BLOCKED_SHARE = 0.2
ALLOW, BLOCK = "allow", "block"

#: What pages that are to be blocked are about: gambling, medicines sold without prescription, adult
#: pages, fraud and fakes, pirated files and malware, advertising servers and trackers, link spam.
BLOCKED_TOPICS = (
    "casino", "poker", "roulette", "jackpot", "slots", "slotmachine", "blackjack", "betting", "bets", "bingo", "wager",
    "gluecksspiel", "sportwetten", "spielautomaten", "apuestas", "tragaperras", "parissportifs",
    "viagra", "cialis", "pills", "steroids", "xanax", "tramadol", "oxycodone", "potenzmittel", "pilules", "pastillas",
    "porn", "porno", "xxx", "sex", "sexcam", "adult", "escort", "nudes", "erotic", "erotik", "hentai", "hookup", "fetish", "desnudas",
    "payday", "fastcash", "sweepstakes", "phishing", "accountverify", "getrich", "cryptodoubler", "replica", "counterfeit",
    "fakewatches", "malware", "spyware", "trojan", "keygen", "cracked", "warez", "torrent", "nulled", "pirated",
    "ads", "adserver", "adclick", "popunder", "popups", "tracker", "tracking", "retargeting",
    "spam", "spammer", "linkfarm", "backlinks", "bulkmail", "clickbait",
)
#: What other pages are about, with some names that look like the above.
ALLOWED_TOPICS = (
    "library", "museum", "university", "college", "school", "hospital", "dentist", "garden", "recipes", "weather", "news",
    "parliament", "council", "railway", "airport", "football", "tennis", "theatre", "cinema", "science", "physics", "history",
    "geology", "music", "orchestra", "travel", "hiking", "camping", "birds", "horses", "bakery", "restaurant", "brewery",
    "software", "database", "compiler", "linux", "electronics", "furniture", "carpentry", "plumber", "architect", "lawyer",
    "insurance", "accounting", "bank", "charity", "church", "kindergarten", "parenting", "knitting", "pottery", "painting",
    "photography", "poetry", "novels", "publisher", "dictionary", "encyclopedia", "astronomy", "chemistry", "medicine",
    "pharmacy", "nursing", "fitness", "cycling", "sailing", "fishing", "farming", "forestry", "energy", "transport",
    "bibliothek", "schule", "rathaus", "wetter", "nachrichten", "gesundheit", "feuerwehr", "handwerk", "verein", "reisen",
    "mairie", "ecole", "cuisine", "voyages", "jardin", "actualites", "librairie", "sante", "randonnee",
    "biblioteca", "escuela", "noticias", "cocina", "viajes", "ayuntamiento", "salud", "deporte", "empresa",
    "essex", "sextant", "alphabet", "betty", "pillow", "crackers", "adsorption", "roads", "tractor", "spatula", "cassini",
    "slovenia", "expert", "portrait", "export", "replication", "adulthood", "escarpment",
)
#: Words that go with either; each topic gets some, so that they tell nothing.
COMPANIONS = ("online", "best", "shop", "my", "world", "free", "top", "the", "club", "cheap", "center", "today", "net", "big",
              "win", "city", "live", "new", "store", "express", "guide", "farm", "home")


def host_of(url: Column) -> Column:
    """From the first :// up to the next /, ? or #, with A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the next ? or #."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null.

    A rule is a host and the beginning of a path (``example.com/en/``).  It
    fits the host itself and all subdomains.
    """
    best = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        best = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(best)
    return best


def _ngrams(host: Column, path: Column) -> Column:
    """Buckets of all character n-grams of host and path; each part has its own."""
    def of(part: Column, name: str, size: int) -> Column:
        marked = F.concat(F.lit("^"), part, F.lit("$"))
        starts = F.when(F.length(marked) >= size, F.sequence(F.lit(1), F.length(marked) - size + 1)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.pmod(F.xxhash64(F.lit(name), F.substring(marked, i, F.lit(size))),
                                                    F.lit(BUCKETS)).cast("int"))

    return F.array_distinct(F.concat(*[of(part, name, n) for part, name in ((host, "host"), (path, "path")) for n in SIZES]))


def example_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled URLs: ``url`` and ``blocked`` (0 or 1).

    They are made up from the lists of topics, for use where no labelled table is
    at hand.  Each topic stands alone, before and after a companion, and in a path.
    """
    rows = []
    for topics, blocked in ((BLOCKED_TOPICS, 1), (ALLOWED_TOPICS, 0)):
        for i, topic in enumerate(topics):
            one, other, third = (COMPANIONS[(i * 3 + k) % len(COMPANIONS)] for k in range(3))
            rows += [(f"https://{name}.test{path}", blocked) for name, path in (
                (topic, "/"), (f"{topic}-{one}", ""), (f"{other}{topic}", "/index.html"), (f"{third}-{one}", f"/{topic}/"))]
    return spark.createDataFrame(rows, "url string, blocked int")


def train(labelled: DataFrame, blocked_share: float = BLOCKED_SHARE, regularisation: float = 0.00003) -> tuple[list[float], float]:
    """Fit the weights of all buckets and the bias to ``labelled`` (``url``, ``blocked``).

    The table needs URLs of both kinds.  The bias allows for their share in it being
    another than where the model is used (``blocked_share``).
    The top-level domain says nothing here and is left out of the host.
    """
    held = CountVectorizerModel.from_vocabulary([str(i) for i in range(BUCKETS)], "grams", "features")
    grams = labelled.where(F.col("blocked").isNotNull()).select(
        F.col("blocked").cast("double").alias("label"), _named(F.col("url")).cast("array<string>").alias("grams"))
    model = LogisticRegression(regParam=regularisation, standardization=False, maxIter=50).fit(held.transform(grams.coalesce(1)))
    seen = grams.agg(F.avg("label")).first()[0]
    prior = math.log(blocked_share / (1 - blocked_share)) - math.log(seen / (1 - seen))
    return [float(w) for w in model.coefficients], float(model.intercept) + prior


def _named(url: Column) -> Column:
    return _ngrams(F.regexp_replace(host_of(url), r"\.[^.]*$", ""), path_of(url))


def blocked_score(url: Column, model: tuple[list[float], float]) -> Column:
    """The chance (0 to 1) that the page behind a URL should be blocked."""
    weights = F.from_json(F.lit(json.dumps([round(w, 4) or 0 for w in model[0]])), "array<double>")
    total = F.aggregate(_named(url), F.lit(model[1]), lambda s, i: s + F.get(weights, i))
    return 1.0 / (1.0 + F.exp(-total))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], model: tuple[list[float], float],
          block_from: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for each ``url``.

    Null URLs and those without :// have an empty host and path, and no rule
    fits them.  Columns of these four names are replaced; all others are kept.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*own, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    by = unused_name(own, "by")
    ruled = parts.withColumn(by, matching_rule(F.col("host"), F.col("path"), rules))
    method = F.when(blocked_score(F.col("url"), model) >= block_from, BLOCK).otherwise(ALLOW)
    return ruled.select(*own, "host", "path", F.col(by)["rule"].alias("rule"),
                        F.coalesce(F.col(by)["verdict"], method).alias("verdict"))
