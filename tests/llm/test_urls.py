import pytest

from tessera.llm import urls


@pytest.fixture
def judged(spark):
    addresses = [
        "https://WWW.Shop.ORG/a?b#c",
        "http://example.org/es/1",
        "http://a.example.org/en/17",
        "http://a.example.org/en/27",
        "http://notexample.org/es/1",
        "http://x.org",
        "http://redshoes.net/de/5",
        "http://bluehats.net/fr/5",
        "no scheme",
        None,
        "ftp://x.com/de/9://y",
        *[f"http://redshoes.com/de/{n}" for n in range(5)],
        *[f"http://bluehats.com/fr/{n}" for n in range(5)],
    ]
    pages = spark.createDataFrame([(i, a, "x") for i, a in enumerate(addresses)], "page_id int, url string, host string")
    words = [("red", 5), ("blue", 5), ("shoes", 3), ("hats", 3), ("s", 1)]
    words = spark.createDataFrame(words, "word string, n long")
    return {row.page_id: row for row in urls.judge(pages, words).collect()}


def test_rules(judged):
    assert judged[0][1:5] == ("www.shop.org", "/a", "org/", "allow")
    assert judged[1].rule == "example.org/es/" and judged[1].verdict == "block"
    assert judged[2].rule == "example.org/en/1" and judged[3].rule == "org/"
    assert judged[4].rule == "org/"
    assert judged[5][1:4] == ("x.org", "", None)
    assert judged[8][1:4] == judged[9][1:4] == ("", "", None)
    assert judged[10][1:4] == ("x.com", "/de/9://y", "com/de/")


def test_words_in_host_names_decide_the_rest(judged):
    assert judged[6].verdict == "block" and judged[7].verdict == "allow"


def test_segmentation():
    split = urls.Segmenter({"red": 5, "shoes": 3, "s": 1, "shoe": 1}).split
    assert split["redshoes"] == ("red", "shoes") and split[""] == ()
    assert "".join(split["zzredqq"]) == "zzredqq"


def test_empty_table(spark):
    words = spark.createDataFrame([], "word string, n long")
    assert urls.judge(spark.createDataFrame([], "page_id long, url string"), words).count() == 0


@pytest.mark.parametrize("others", [10**6, 10**8])
def test_rare_words_still_split_names_when_the_rest_grows_a_hundredfold(spark, others):
    words = [("red", 10), ("shoes", 10), ("other", others)]
    names = spark.createDataFrame([("redshoes",), ("q" * 200,)], "name string")
    found = dict(urls.split_names(names, spark.createDataFrame(words, "word string, n long")).collect())
    assert found["redshoes"] == ["red", "shoes"] and "".join(found["q" * 200]) == "q" * 200
