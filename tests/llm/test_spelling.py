"""Near words, forms and roots against a comparison of all words."""

import random

from pyspark.sql import functions as F

from ridelake.llm.spelling import count_words, follow, near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_equal_all_pairs(spark):
    rng = random.Random(4)
    words = sorted({"".join(rng.choice("abé") for _ in range(rng.randint(7, 9))) for _ in range(400)} | {"aaaaaaa", "aaaaaaaa"})
    found = near_words(spark.createDataFrame([(w, i + 2) for i, w in enumerate(words)], "word string, n long")).collect()
    pairs = [tuple(sorted((r.a, r.b))) for r in found]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if one_edit(a, b)}
    number = {w: i + 2 for i, w in enumerate(words)}
    assert all(number[r.a] == r.a_n and number[r.b] == r.b_n for r in found)


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([("Garden-gardeners GARDENERS éclairs Éclairs sixsix",), ("gardeners1éclairs",), (None,), ("",)], "text string")
    assert {r.word: r.n for r in count_words(docs).collect()} == {"gardeners": 3, "éclairs": 2}


def test_forms_are_followed_to_their_root(spark):
    # words made up so that each is a slip of the next, which is ten times as frequent
    times = {"lanterns": 300, "lanterna": 25, "lantern": 300, "lanerna": 2, "windmill": 40, "windmills": 5}
    docs = spark.createDataFrame([(" ".join([w] * n), 1) for w, n in times.items()], "text string, n int")
    found = {r.word: r for r in spelling_variants(docs).collect()}
    assert {w: (r.n, r.form, r.root, r.form_n) for w, r in found.items()} == {
        "lanterns": (300, None, "lanterns", None), "lantern": (300, None, "lantern", None), "lanterna": (25, "lantern", "lantern", 300),
        "lanerna": (2, "lanterna", "lantern", 25), "windmill": (40, None, "windmill", None), "windmills": (5, None, "windmills", None),
    }
    assert found["lanterna"].n_near == 3 and found["windmill"].n_near == 1


def test_long_chains_and_no_words(spark):
    links = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(11)], "word string, form string")
    assert {r.root for r in follow(links).collect()} == {"w11"}
    assert spelling_variants(spark.range(0).select(F.lit("x").alias("text"))).count() == 0
