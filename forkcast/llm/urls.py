"""URL filters: host and path rules first, then a logistic regression on hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.text import bind

GRAM, BUCKETS = 4, 4096

# Made-up addresses that show what is unwanted (advertising, gambling, pills, fast money, link farms) and what is not.
# Both kinds have the same kinds of paths, so that languages and page numbers tell nothing.
UNWANTED = """royal-casino.example/en/12 casino-online.example/fr/81 www.bestcasino.example/ mobile-casino.example/es/20
freebets-club.example/en/77 sportsbets.example/de/8 betting-tips.example/en/odds/5 poker-room.example/en/4 slots-jackpot.example/
lucky-jackpot.example/fr/win/3 bingo-bonus.example/en/458 discount-pills.example/en/31 buypills.example/es/12 m.winbig.example/en/9
online-pharmacy.example/en/buy/12 cheap-meds.example/de/52 diet-pills.example/en/300 buy-viagra.example/ link-farm.example/en/66
www.linkfarm.example/es/17 seo-links.example/en/15.html clickfarm.example/fr/6 spam-links.example/en/1 blogspam.example/de/180
adserver.example/c?id=1 ads.tracker.example/en/99 track-clicks.example/en/8 ads-click.example/fr/144 popup-ads.example/
banner-ads.example/en/2 free-money.example/es/44 cheap-watches.example/en/18 payday-loans.example/en/60 instant-loans.example/fr/3
get-rich-fast.example/en/14 win-prizes.example/de/5 free-gift-cards.example/ cheap-replica-bags.example/en/21 xxx-videos.example/es/7
hot-singles.example/en/88 best-deals-now.example/fr/9 adult-cams.example/en/31 crypto-doubler.example/de/20
www.casinos.example m.spam.example www.adtracking.example cheapmeds.example loans-now.example""".split()
WANTED = """news.example/world/12 library.example/en/books/5 weather.example/fr/paris university.example/research/9
recipes.example/en/soup/77 blog.garden.example/2021/05/roses www.museum.example/de/20 trains.example/es/times m.bank.example/
city-council.example/en/minutes/4 history.example/fr/articles/81 physics.example/en/papers/300 www.school.example/en/15.html
blog.travel.example/en/norway/3 forum.cooking.example/en/thread/99 health.example/de/advice/8 wiki.example/en/Whale
sports.example/en/results/17 www.music.example/fr/concerts/6 science.example/es/notas/44 market.example/en/report/31
docs.software.example/en/install open-source.example/project/readme law.example/en/cases/1998/7 church.example/en/events
www.hospital.example/en/visitors astronomy.example/en/planets/saturn old-maps.example/en/1850 poetry.example/de/gedichte/12
blog.teacher.example/2019/11/fractions farmers.example/en/wheat/9 railway-museum.example/ theatre.example/fr/saison/3
www.newspaper.example/en/opinion/458 radio.example/es/programas/21 chess-club.example/en/games/60 birds.example/en/heron
national-park.example/en/trails/2 language.example/en/grammar/31 www.company.example/en/about mathematics.example/en/proofs/88
stories.example/en/chapter/14 mountain-rescue.example/de/berichte/5 painters.example/fr/monet m.dictionary.example/en/word/other
encyclopedia.example/en/rivers/danube www.government.example/en/forms/18 parents.example/en/reading/6 gallery.example/es/
www.university.example newspaper.example library.example www.city.example hospital.example music.example bakery.example
carpenter.example www.harbour.example notes.example architecture.example orchard.example photography.example""".split()


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the pages of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def labelled_urls(spark: SparkSession) -> DataFrame:
    """(url, blocked): the small table that the filter learns from by default."""
    rows = [(f"https://{u}", label) for urls, label in ((UNWANTED, 1.0), (WANTED, 0.0)) for u in urls]
    return spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(u).alias("url"), F.lit(label).alias("blocked")) for u, label in rows))))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both are empty for NULL and where ``://`` is missing."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matched_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as a struct of rule and verdict, or NULL."""
    def fits(rule: Rule) -> Column:
        host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        return host & F.col("path").startswith(rule.path)
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    return F.coalesce(*(F.when(fits(r), F.struct(
        F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered),
        F.lit(None).cast("struct<rule: string, verdict: string>"))


def _grams() -> Column:
    """Distinct runs of GRAM characters of host and path, with a mark at either end of the host."""
    text = F.concat(F.lit("^"), "host", F.lit("$"), F.translate("path", ascii_uppercase, ascii_lowercase))
    return bind(F.split(text, ""), lambda c: F.array_distinct(F.transform(
        c, lambda _, i: F.concat(*(F.coalesce(F.get(c, i + k), F.lit("")) for k in range(GRAM))))))


def filter_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of ``pages`` (page_id, url).

    The longest rule that fits decides.  Where none fits, ``rule`` is NULL and
    the verdict is ``block`` if a logistic regression, learnt from
    ``labelled`` (url, blocked), gives ``score`` 0.5 or more.  A URL that is
    NULL or has no ``://`` has an empty host and path and is judged as such.
    Repeated rows are judged one by one.
    """
    def parts(df: DataFrame, *columns: str) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        return df.select(*columns, host.alias("host"), path.alias("path")).withColumn("grams", _grams())
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True)
    model = LogisticRegression(labelCol="blocked", regParam=0.02, maxIter=50).fit(
        hashing.transform(parts(labelled, "blocked")))
    scored = model.transform(hashing.transform(parts(pages, "page_id")))
    guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return (scored.withColumn("matched", matched_rule(rules))
            .select("page_id", "host", "path", F.col("matched.rule").alias("rule"),
                    F.coalesce("matched.verdict", guess).alias("verdict"),
                    vector_to_array("probability")[1].alias("score")))
