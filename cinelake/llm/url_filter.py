"""Allow and block verdicts for web addresses.

Rules on hosts and paths come first. An address that none fits is judged by its
words: host and path are cut into words, also where they are written together,
by the most likely split under word frequencies, and a multinomial naive Bayes
classifier weighs the words of blocked against those of allowed addresses.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.lake import read_table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Made-up names of sites to block, by kind: adult, gambling, medicine and goods, money, piracy, spam, advertising.
BLOCKED_NAMES = """
sex videos, sex chat, live sex, sex cams, sex shop, sex tube, sex movies, sex toys, sex dating, free sex,
sex stories, sex pics, xxx videos, xxx tube, xxx movies, xxx pics, free xxx, porn tube,
porn videos, free porn, porn pics, porn stars, nude pics, nude girls, nude cams, hot girls, hot milf, milf tube,
escort girls, escort service, city escort, adult dating, adult videos, adult cams, adult chat, adult movies, adult toys, adult shop, adult site,
adult pics, erotic stories,
erotic massage, hentai tube, hentai pics, fetish cams, naked girls, cam girls, hookup tonight, sexy singles,
online casino, live casino, casino bonus, best casino, casino slots, poker online, poker bonus, poker room,
play poker, poker stars, gambling tips, online gambling, gambling sites, gambling bonus, sports betting, betting odds,
betting tips, live betting, sports bets, live bets, sure bets, slots jackpot, free slots, slots online, jackpot city,
mega jackpot, lottery winner, lottery jackpot, roulette online, roulette wheel, blackjack online, bingo bonus,
viagra online, buy viagra, generic viagra, viagra store, cialis online, buy cialis, generic cialis, diet pills,
miracle pills, sleeping pills, pills online, pills store, cheap meds, meds online, tramadol online, xanax online,
replica watches, replica bags, fake watches, cheap replica, fake passports, weight loss miracle,
payday loans, payday cash, fast loans, instant loans, quick cash, fast cash, instant cash, earn cash,
get rich quick, get rich fast, bitcoin doubler, crypto doubler, forex robot, win prizes, free prizes, prizes winner,
warez download, warez forum, keygen download, crack keygen, serial keygen, software crack, torrent movies,
torrent download, free torrent, pirate torrent, cracked games, cracked apps,
link farm, click farm, content farm, bot farm, spam bot, spam mail, spam links, spam sender, spam blog, comment spam,
email spam, forum spam, seo links, seo spam, backlinks cheap,
buy backlinks, buy followers, buy likes, followers cheap, traffic bot, bulk mailer, malware download, phishing kit,
ad server, ad network, ad clicks, ads server, ads network, ads delivery, popup ads, banner ads, click tracker,
tracking pixel, user tracking, pixel tracking, track clicks, track users, popunder network, adserver
""".replace("\n", " ").split(",")
#: Made-up names of ordinary sites: news, learning, public life, trade, leisure, technology.
ALLOWED_NAMES = """
city news, daily news, world news, evening post, morning herald, daily times, weather report, press review, radio live,
public library, science museum, history museum, art gallery, university press, state university, high school,
school garden, language course, online courses, video lectures, math lessons, open science, data journal,
medical journal, world atlas, photo archive, film archive, national archive, book review, music review,
city council, law office, court records, tax office, health center, health advice, family doctor, dental clinic,
children hospital, animal shelter, red cross, food bank, church community, community forum, sex education,
book shop, garden tools, garden center, farm market, organic farm, family farm, dairy farm, wind farm, home repair,
web design, car rental, cheap flights, hotel booking, furniture store, online store, coffee house, credit union,
savings bank, money advice, cash register, student loans, insurance company, real estate, job search,
travel guide, street map, train schedule, bus tickets, mountain hiking, national park, wild birds, city marathon,
local sports club, sports results, football club, chess club, running track, race track, film festival, jazz festival,
theater tickets, cooking recipes, bread recipes, wine tasting, hot springs, board games, video games, movie reviews,
free software, open source, software download, linux kernel, tech magazine, computer science, cloud hosting,
mail server, network tools, code review, developer docs, mobile apps, green energy, solar power, water works,
prize winners, girls school, adult education, user manual, free press, free speech, bulk goods, win doors
""".replace("\n", " ").split(",")
#: What sites to block are about, by kind: adult, gambling, medicine, fakes and fraud, piracy, spam and advertising.
BLOCKED_SUBJECTS = """
adult porn porno sex xxx nude nudes naked erotic erotica hentai fetish bdsm milf escort escorts hookup hookups swinger swingers
stripper striptease camgirl camgirls webcams sexy sexcam topless lingerie playmate lesbians kinky
casino casinos poker gambling gamble betting bet bets bookmaker bookie slots slot jackpot roulette blackjack baccarat
lottery lotto wager wagers bingo
viagra cialis levitra xanax valium tramadol oxycodone opioid opioids steroid steroids pills meds painkillers
replica replicas counterfeit fake fakes payday giveaway giveaways doubler ponzi scam scams fraud hacked stolen prizes
warez keygen keygens torrent torrents cracked cracks pirated serials nulled
spam spammer spammers phishing malware spyware adware botnet bots backlinks followers popup popups popunder adserver ad ads
tracker trackers clickbait
""".split()
#: What ordinary sites are about, with words that hold one of the above by chance.
ALLOWED_SUBJECTS = """
news weather radio journal magazine press library museum gallery theater opera orchestra music piano guitar festival
school college university teacher student course lesson science physics chemistry biology history geography language
grammar alphabet dictionary math economics philosophy essay atlas archive document analysis
city town village county council parliament court law police fire tax passport embassy essex sussex middlesex
hospital clinic doctor dentist nurse therapist pharmacy medicine health fitness yoga nutrition diet
church temple charity volunteer community neighbors family children baby parents wedding
farm garden flower forest river mountain ocean island bird dog cat horse animal pet adoption
kitchen recipe bakery bread cheese wine coffee cocktail grape restaurant cracker
house home furniture carpet paint plumber builder architect roof window
car bicycle train airport travel hotel hostel camping hiking sailing skiing adventure map
football tennis chess cricket marathon swimming athletics track club league
bank insurance pension savings loan invoice money card office job career
computer software hardware linux database network server developer code cloud phone camera photo video film movie
book books novel poem author story comics toy puzzle game games shop market fashion jewelry shoes cashmere
king queen royal palace star sun moon night day gold silver red blue green black white big little old new good better
free cheap fast live hot best movies videos tickets deals reviews girls boys singles chat
""".split()
#: Words that names of all kinds of sites have; each subject is an example with each of them.
SITE_WORDS = "online zone site top my portal".split()
ALLOWED_EXAMPLES = ALLOWED_NAMES + [f"{subject} {word}" for subject in ALLOWED_SUBJECTS for word in SITE_WORDS]
#: Sites to block have ordinary words in their names too: each subject also stands beside as many of these, in turn.
BLOCKED_EXAMPLES = BLOCKED_NAMES + [
    f"{subject} {word}" for i, subject in enumerate(BLOCKED_SUBJECTS) for j, site_word in enumerate(SITE_WORDS)
    for word in (site_word, ALLOWED_SUBJECTS[(i * len(SITE_WORDS) + j) % len(ALLOWED_SUBJECTS)])]
#: Parts of addresses that say nothing about a site.
NEUTRAL = frozenset("www web m mobile blog blogs http https html htm php index".split())

LEAST_TITLE_COUNT = 3
LONGEST_WORD = 24
BLOCKED_SHARE = 0.2
SMOOTHING = 0.5
CACHED_NAMES = 200_000


class AddressModel:
    """Word frequencies to split names by, and word weights to judge them by."""

    def __init__(self, frequencies: dict[str, int], blocked: list[str] = BLOCKED_EXAMPLES,
                 allowed: list[str] = ALLOWED_EXAMPLES):
        bad, good = (Counter(w for name in names for w in name.split()) for names in (blocked, allowed))
        words = {*bad, *good}
        total = sum(frequencies.values()) + 1
        # Words of the examples are ordinary ones, whether or not the corpus has them.
        counts = {w: n for w, n in frequencies.items() if len(w) > 1} | {
            w: max(frequencies.get(w, 0), total // 5000, 1) for w in words}
        self.total = math.log(sum(counts.values()))
        self.costs = {w: self.total - math.log(n) for w, n in counts.items()}
        b, g = (sum(c.values()) + SMOOTHING * len(words) for c in (bad, good))
        self.weights = {w: math.log((bad[w] + SMOOTHING) / b) - math.log((good[w] + SMOOTHING) / g) for w in words - NEUTRAL}
        self.prior = math.log(BLOCKED_SHARE / (1 - BLOCKED_SHARE))
        self._cache: dict[str, list[str]] = {}

    def segment(self, name: str) -> list[str]:
        """The most likely words that ``name`` is written together from."""
        if (known := self._cache.get(name)) is not None:
            return known
        best, start = [0.0], [0]
        for end in range(1, len(name) + 1):
            cost, at = min((best[a] + self.costs.get(name[a:end], self.total + 2.3 * (end - a)), a)
                           for a in range(max(0, end - LONGEST_WORD), end))
            best.append(cost)
            start.append(at)
        words, end = [], len(name)
        while end:
            words.append(name[start[end]:end])
            end = start[end]
        if len(self._cache) >= CACHED_NAMES:
            self._cache.clear()
        self._cache[name] = words[::-1]
        return words[::-1]

    def blocked(self, host: str, path: str) -> float:
        """The probability that an address is one to block."""
        names = re.findall("[a-z]+", host.rpartition(".")[0] + " " + path.lower())
        odds = self.prior + sum(self.weights.get(w, 0.0) for name in names for w in self.segment(name))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def word_frequencies(texts: DataFrame, text: str, most: int | None = None, least: int = 1) -> dict[str, int]:
    """The words that a column has ``least`` times or more, counted over all rows; only the ``most`` commonest if given."""
    words = texts.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{2,24}"), F.lit(0))).alias("w"))
    counts = words.groupBy("w").count().where(F.col("count") >= least)
    if most is not None:
        counts = counts.orderBy(F.desc("count"), "w").limit(most)
    return {r["w"]: r["count"] for r in counts.collect()}


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path; empty for null or other text. A-Z are lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or above it and whose path begins ``path``, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, rest = rule.partition("/")
        below = F.endswith(F.concat(F.lit("."), host), F.lit("." + name))
        fits.append(F.when(below & F.startswith(path, F.lit("/" + rest)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def with_verdict(pages: DataFrame, model: AddressModel, url: str = "url", out: str = "address",
                 rules: dict[str, str] | None = None) -> DataFrame:
    """``pages`` and a struct ``out`` of ``host, path, rule, blocked, verdict``, a row for every row.

    ``blocked`` is the classifier's probability, and decides where no rule fits. A
    null address or one without ``://`` has an empty host and path and is allowed.
    """
    rules = RULES if rules is None else rules
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in batches:
            yield pd.Series([shared.value.blocked(h, p) for h, p in zip(hosts, paths)], dtype="float64")

    host, path = host_of(F.col(url)), path_of(F.col(url))
    rule = fitting_rule(host, path, rules)
    known = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.create_map()
    parts = pages.withColumn(out, F.struct(host.alias("host"), path.alias("path"), rule.alias("rule"),
                                           judged(host, path).alias("blocked")))
    x = F.col(out)
    own = F.when(x["blocked"] > 0.5, "block").otherwise("allow")
    return parts.withColumn(out, F.struct(x["host"].alias("host"), x["path"].alias("path"), x["rule"].alias("rule"),
                                          x["blocked"].alias("blocked"),
                                          F.when(x["rule"].isNull(), own).otherwise(known[x["rule"]]).alias("verdict")))


def url_verdict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's address."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    titles = pages.select(F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title", 1).alias("title"))
    model = AddressModel(word_frequencies(titles, "title", least=LEAST_TITLE_COUNT))
    x = with_verdict(pages.select("page_id", "url"), model)
    return x.select("page_id", *(f"address.{c}" for c in ("host", "path", "rule", "verdict", "blocked")))
