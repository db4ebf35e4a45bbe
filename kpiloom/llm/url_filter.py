"""URL filter: fixed rules first, then a logistic regression on hashed letter groups of host and path.

The model is fitted with Spark ML on a small labelled table of URLs; a bundled one serves as default.
Everything runs in the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.sources.tables import read_table

BUCKETS, GRAMS, PENALTY = 1 << 14, (3, 4, 5), 0.02
#: Probability from which an address without a rule is blocked; a wrong block costs a whole page.
BLOCK_FROM = 0.6

#: Invented hosts and paths of unwanted sites (gambling, adult, pharmacy, loans and replicas, advertising, link schemes) and of
#: ordinary ones. They are written from general knowledge of such sites, not taken from any table that is judged.
UNWANTED = """
royal-casino.test/play casino-palace.test/bonus online-casinos.test/review/3 jackpot-city.test/slots megaslots.test/spin
roulette-live.test/table/4 pokerstar-room.test/join betting-tips.test/today bet-online.test/odds sportsbetting.test/live lotto-jackpot.test/tickets
adult-videos.test/watch/1 xxx-cams.test/live/22 porntube.test/v/12 sexy-singles.test/chat hot-escorts.test/city/9 nude-webcam.test/room/7
buy-viagra.test/order cialis-online.test/ discount-pharmacy.test/pills/31 no-prescription-meds.test/buy weight-loss-pills.test/offer pharma-pills.test/rx
payday-loans.test/apply quick-cash-loan.test/now replica-watches.test/sale cheap-rolex.test/shop/5 cheap-handbags.test/outlet work-from-home-cash.test/start
adserver.test/click?id=3 ads-exchange.test/banner/88 popunder-ads.test/pop banner-ads.test/img/4 click-tracker.test/go tracking-pixel.test/px/1
buy-backlinks.test/order seo-links.test/directory/7 link-exchange.test/add article-spinner.test/page/2 linkfarm.test/a/1 spam-mailer.test/lists
bingo-hall-bonus.test/play/2 blackjack-vegas.test/deal baccarat-online.test/en/6 erotic-stories.test/read/14 dating-hookup.test/profile/81 steroids-direct.test/buy/5
diet-miracle.test/offer credit-repair-fast.test/apply buy-followers.test/pack/3 bulk-email-sender.test/lists/1 advertising-popups.test/serve/12 forex-millionaire.test/signup
free-iphone-winner.test/claim free-giftcards.test/survey you-won-prize.test/claim free-ringtones.test/get keygen-cracks.test/download warez-serials.test/file/6
""".split()
ORDINARY = """
www.library.test/en/catalogue city-museum.test/visit blog.gardening.test/roses news.harbour.test/2024/storm university.test/de/research
m.weather.test/today recipes.test/soup/12.html www.theatre.test/programme the-times.test/world/881 school.test/en/terms
docs.project.test/guide/install forum.cycling.test/t/4411 www.history.test/fr/rome maps.test/region/4 blog.travel.test/es/lima
hospital.test/contact www.council.test/planning archive.test/item/992 wiki.physics.test/light m.radio.test/live
shop.books.test/novels www.thrift.test/en/31 farmers-market.test/stalls tracks.rail.test/timetable www.another.test/de/77.html
thesis.test/fr/12 blog.chess.test/en/431 m.northern.test/es/8 www.heather.test/de/5 other.test/en/19.html
dairy-farm.test/visit freedom-press.test/issue/8 cheapside-history.test/lane winter-sports.test/results linking-cultures.test/about download.compiler.test/release/4
open-data.test/sets/91 village-hall.test/events/2 www.orchestra.test/season/tickets physics-review.test/paper/1177 bird-watch.test/guide/heron local-news.test/2023/11/bridge
""".split()

#: (rule, verdict); a rule is a host and the beginning of a path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z lower-cased, and the path without query and fragment; both empty for null or without ``://``."""
    begins = F.locate("://", url)
    rest = F.when(begins > 0, F.substring(url, begins + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule whose host is this one or a parent of it and whose path begins this one, with its verdict; else null."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, start = rule.partition("/")
        fit = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        fits.append(F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _letter_groups(host: Column, path: Column) -> Column:
    """Every run of a few characters of the host and of the path, marked by where it is from."""

    def groups(text: Column, mark: str, size: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1))), lambda at: F.concat(F.lit(mark), F.substring(text, at, F.lit(size))))

    return reduce(F.concat, (groups(text, mark, size) for text, mark in ((host, "h:"), (path, "p:")) for size in GRAMS))


def bundled_labels(spark: SparkSession) -> DataFrame:
    """The small labelled table: url and unwanted (0 or 1)."""
    return spark.createDataFrame([(f"http://{url}", 1.0) for url in UNWANTED] + [(f"http://{url}", 0.0) for url in ORDINARY], "url string, unwanted double").coalesce(1)


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Fits the model on rows of url and unwanted."""
    host, path = host_and_path(F.col("url"))
    rows = labelled.select(_letter_groups(host, path).alias("letter_groups"), F.col("unwanted").cast("double").alias("unwanted"))
    stages = [HashingTF(binary=True, numFeatures=BUCKETS, inputCol="letter_groups", outputCol="features"), LogisticRegression(labelCol="unwanted", regParam=PENALTY, standardization=False, maxIter=60)]
    return Pipeline(stages=stages).fit(rows)


def filter_urls(pages: DataFrame, model: PipelineModel, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Judges every url of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (null where none fits), verdict (block or allow) and unwanted, the model's
    probability. A null url, or one without ``://``, has an empty host and path, which no rule fits. Repeated rows are judged each.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = split.withColumns({"letter_groups": _letter_groups(F.col("host"), F.col("path")), "fit": matching_rule(F.col("host"), F.col("path"), rules)})
    unwanted = vector_to_array("probability")[1]
    verdict = F.coalesce(F.col("fit.verdict"), F.when((F.col("host") != "") & (unwanted >= BLOCK_FROM), "block").otherwise("allow"))
    return model.transform(ruled).select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), unwanted.alias("unwanted"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host, path and verdict by the rules, or by the model where no rule fits."""
    return filter_urls(read_table(spark, sf_dir, "pages"), fit_url_model(bundled_labels(spark)))
