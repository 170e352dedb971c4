"""Blocking or allowing web pages by their URL: a rule list, and a classifier for the rest.

The classifier is a logistic regression over hashed character trigrams of host and path,
fitted to a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host names and paths, all made up, of the kinds that a web corpus leaves out and keeps.
BLOCKED = """
low-cost-pills.example/order  buy-pills-online.example/  discount-pills.example/en/12  casino-royal.example/play
night-casino.example/bonus  casino-jackpot.example/slots  sure-bets.example/odds  bets-online.example/en/3  daily-bets.example/
adult-videos.example/x/1  adult-chat.example/live  adult-pics.example/7  spam-offers.example/links  link-farm.example/out
spam-links.example/page/9  ads-server.example/click  ads-pixel.example/pixel  redirect-ads.example/r  click-track.example/en/1
poker-bonus.example/  xxx-pics.example/en/44  payday-loans.example/apply  replica-watches.example/shop  win-prizes.example/now
m.casino-games.example/en/8  www.free-pills.example/fr/2  blog.spam-seo.example/en/5  www.adult-dates.example/de/6
www.diet-pills.example/en/31  sleep-pills.example/fr/8  blog.adult-shop.example/en/77  adult-cams.example/es/4
m.mega-casino.example/en/52  casino-tips.example/de/9  horse-bets.example/en/15  m.ads-banner.example/fr/3
"""
ALLOWED = """
www.city-library.example/en/opening-hours  news.example/world/2024/story  blog.gardening.example/en/12  museum.example/visit
docs.software.example/guide/install  university.example/physics/course  m.weather.example/en/9  recipes.example/soup/3
blog.travelnotes.example/fr/82  www.history.example/de/article/15  science.example/es/41  shop.books.example/fiction
www.townhall.example/services  forum.cycling.example/thread/77  health.example/en/advice  school.example/calendar
blog.theorchard.example/en/364  m.thinker.example/en/25  thornton.example/en/685  therapy.example/en/76  www.winter.example/3
music.example/en/concerts  www.river-trust.example/en/5  old-town.example/fr/21  open-data.example/en/sets  maps.example/es/8
blog.nordic.example/de/53  m.station.example/en/148  www.bettany.example/en/6  astronomy.example/en/stars  farmers.example/en/2
best-walks.example/en/7  free-lectures.example/en/9  good-eats.example/fr/31  home-cooking.example/en/pies  www.new-films.example/8
"""


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty if it is NULL or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: ``url`` and ``label`` (1 for pages to block).

    A page without a URL is one to allow, as nothing speaks against it.
    """
    rows = [("", 0.0)] * 3 + [(f"http://{u}", float(label)) for label, text in ((1, BLOCKED), (0, ALLOWED)) for u in text.split()]
    return spark.createDataFrame(rows, "url string, label double")


def fit(labelled: DataFrame, features: int = 1 << 16) -> PipelineModel:
    """Fit the classifier to a small table of ``url`` and ``label``."""
    host, path = split_url(F.col("url"))
    model = Pipeline(stages=[HashingTF(inputCol="_grams", outputCol="_features", numFeatures=features),
                             LogisticRegression(featuresCol="_features", regParam=0.01, maxIter=100,
                                                rawPredictionCol="_raw", probabilityCol="_odds", predictionCol="_blocked")])
    return model.fit(labelled.select("label", _trigrams(host, path).alias("_grams")))


def _trigrams(host: Column, path: Column) -> Column:
    text = F.concat(F.lit("^"), host, path, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1))), lambda i: F.substring(text, i, 3))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: PipelineModel) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages, replacing columns of these names.

    Of the rules that fit a URL the one with the longest text decides, and ``rule`` names it
    (host and path); among equally long ones the first of ``rules``. Where none fits, ``rule``
    is NULL and the classifier decides. Pages without a URL have an empty host and path and are
    judged like any other. All other columns stay, whatever their names.
    """
    host, path = split_url(F.col("url"))
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("_row")
    judged = pages.select(row, host.alias("host"), path.alias("path"))
    fitting = [(r, (F.concat(F.lit("."), "host").endswith("." + r.host)) & F.col("path").startswith(r.path))
               for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    rule, decided = (F.coalesce(*[F.when(fits, F.lit(value(r))) for r, fits in fitting], F.lit(None).cast("string"))
                     for value in (lambda r: r.host + r.path, lambda r: r.verdict))
    judged = judged.withColumns({"rule": rule, "_decided": decided, "_grams": _trigrams(F.col("host"), F.col("path"))})
    learned = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    found = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule"), "verdict": F.coalesce("_decided", learned)}
    kept = [F.col("_row").getField(c).alias(c) for c in pages.columns if c not in found]
    return model.transform(judged).select(*kept, *[column.alias(name) for name, column in found.items()])
