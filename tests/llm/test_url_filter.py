"""Parts of addresses, fitting rules, split names and the classifier's verdicts."""

from cinelake.llm.url_filter import ALLOWED_EXAMPLES, BLOCKED_EXAMPLES, AddressModel, with_verdict, word_frequencies

# Made up for the test, and not among the examples.
UNSEEN_BLOCKED = """
pokerpalace luckyslots royalcasino megabet betking spinandwin jackpotparty vipbetting bonusbets hotsexcams
nakedcelebs adultfriend sexyselfies xxxarchive eroticnovels swingerclub escortagency pornhouse stripcams lesbiansex
cheapviagra dietpillshop rolexreplica fakediploma steroidshop opioidpills easypayday cryptogiveaway bitcoinprofits
freegiftcards claimyourprize getrichnow movietorrents crackedsoftware keygenworld warezcity hackedaccounts
stolencards buyfollowersnow seobacklinks adtracking popads spammerlist phishingpage malwarehost clickbots bulkspam
trackerpixel
""".split()
UNSEEN_ALLOWED = """
cityhospital greengarden schoolbooks localweather historyofart musicteacher sailingclub winterhiking breadbakery
bicyclerepair usedcars pianolessons chemistrynotes airporttransfer housepainting flowershop dogtraining taxadvice
villagechurch jobmarket computerrepair mathforum winebar footballnews cardgames essexcounty middlesexlibrary
sussexfarms alphabet betterhomes therapist cocktailbar classicmusic grapefruit adventurepark cashmereshop
crackerrecipes popmusic towerlibrary freeconcerts bestrecipes liveradio cheapbooks hotelreviews adoptacat
trackandfield bonusmaterial linkedlists pharmacyschool moneymuseum
""".split()


def verdicts(spark, urls):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "n int, url string, host string")
    out = with_verdict(pages, AddressModel({"the": 900, "news": 50, "farm": 20})).orderBy("n").collect()
    return [(r["address"]["host"], r["address"]["path"], r["address"]["rule"], r["address"]["verdict"]) for r in out]


def test_parts_and_longest_rule(spark):
    cases = {
        "http://A.Example.NET/en/1?q=://x/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
        "http://a.org/fr/x\ny": ("a.org", "/fr/x\ny", "org/fr/", "allow"),
        "http://org/fr": ("org", "/fr", None, "allow"),
        "http://net": ("net", "", None, "allow"),
        "http://É.example.org?a": ("É.example.org", "", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert dict(zip(cases, verdicts(spark, list(cases)))) == cases


def test_names_are_split_and_judged():
    model = AddressModel({"the": 900, "news": 50, "daily": 50, "tion": 30})
    assert model.segment("freebets") == ["free", "bets"]
    assert model.segment("dailynews") == ["daily", "news"]
    assert model.segment("") == []
    assert "".join(model.segment("qqqq" * 20)) == "qqqq" * 20
    for host in ("freebets.example.org", "cheap-pills.example.org", "www.onlinecasino.com", "spamfarm.example.org"):
        assert model.blocked(host, "/") > 0.5, host
    for host in ("www.citynews.com", "sciencemuseum.org", "thther.example.org", "publiclibrary.example.com"):
        assert model.blocked(host, "/en/12.html") < 0.5, host


def test_word_frequencies_cover_all_rows(spark):
    titles = spark.createDataFrame([("The news",), ("the The x",), (None,), ("",)], "title string")
    assert word_frequencies(titles, "title") == {"the": 3, "news": 1}
    assert word_frequencies(titles, "title", most=1) == {"the": 3}
    assert word_frequencies(titles.limit(0), "title") == {}


def test_names_that_are_not_in_the_examples():
    model = AddressModel({"the": 900, "news": 50, "daily": 50, "tion": 30})
    examples = {name.replace(" ", "") for name in (*BLOCKED_EXAMPLES, *ALLOWED_EXAMPLES)}
    bad = ("sex", "xxx", "viagra", "poker", "gambling", "pokernight", "casinoroyal", "nudebeach", "cialisshop", "blog.pokernight")
    good = ("riverfarm", "villagelibrary", "sciencenews", "gardenclub", "bookfestival", "m.villagelibrary", "blog", "www")
    assert not examples & {*bad, *good}
    for name in bad:
        assert model.blocked(f"{name}.com", "/") > 0.5, name
    for name in good:
        assert model.blocked(f"{name}.com", "/") < 0.5, name
    assert model.blocked("blog.x.com", "/") == model.blocked("www.m.com", "/") == model.blocked("x.com", "/")


def test_rare_words_are_kept(spark):
    titles = spark.createDataFrame([("rare rare words",)], "title string")
    assert word_frequencies(titles, "title", least=2) == {"rare": 2}


def test_error_rates_on_unseen_names():
    model = AddressModel({"the": 900, "news": 50, "daily": 50, "tion": 30})
    examples = {name.replace(" ", "") for name in (*BLOCKED_EXAMPLES, *ALLOWED_EXAMPLES)}
    assert not examples & {*UNSEEN_BLOCKED, *UNSEEN_ALLOWED}
    missed = [name for name in UNSEEN_BLOCKED if model.blocked(f"{name}.com", "/") <= 0.5]
    wrong = [name for name in UNSEEN_ALLOWED if model.blocked(f"{name}.com", "/") > 0.5]
    assert len(missed) <= 0.15 * len(UNSEEN_BLOCKED), missed
    assert len(wrong) <= 0.05 * len(UNSEEN_ALLOWED), wrong


def test_split_is_the_likeliest_of_all():
    model = AddressModel({"the": 900, "then": 40, "news": 50, "en": 30, "hen": 20})

    def cost(words):
        return sum(model.costs.get(w, model.total + 2.3 * len(w)) for w in words)

    for name in ("thenews", "thenthe", "newsthen", "thenen", "xthenq"):
        splits = [[]]
        for i, letter in enumerate(name):
            splits = [s + [letter] for s in splits] + ([s[:-1] + [s[-1] + letter] for s in splits] if i else [])
        assert abs(cost(model.segment(name)) - min(map(cost, splits))) < 1e-9, name
