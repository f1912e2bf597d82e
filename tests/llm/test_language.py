import random
import tracemalloc

from pricekpi.llm.language import MixtureModel, language_of, language_profiles

# Made-up languages: each has its own syllables.
SYLLABLES = {"aa": ["ba", "lo", "mi", "ne"], "bb": ["krz", "czy", "wsz", "prze"], "cc": ["oui", "eau", "ais", "ent"]}


def prose(lang: str, words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def model(spark) -> MixtureModel:
    rows = [(prose(lang, 80, i), lang) for lang in SYLLABLES for i in range(10)] + [(None, "aa"), ("x", None)]
    return MixtureModel(language_profiles(spark.createDataFrame(rows, "text string, lang string")))


def test_unseen_texts_and_mixtures(spark):
    known = model(spark)
    for lang in SYLLABLES:
        assert all(next(iter(known.shares(prose(lang, 30, seed)))) == lang for seed in range(100, 130))
    mixed = known.shares(prose("aa", 60, 1) + " " + prose("bb", 60, 2))
    assert set(mixed) == {"aa", "bb"} and 0.2 < min(mixed.values()) and abs(sum(mixed.values()) - 1) < 0.01
    assert len(known.shares(prose("cc", 100, 3))) == 1


def test_undetermined_texts(spark):
    texts = [(None,), ("",), ("12 %% !",), (prose("aa", 20, 4) * 500,)]
    docs = spark.createDataFrame(texts, "text string")
    found = [r[0] for r in docs.select(language_of(model(spark))("text")).collect()]
    assert [r.lang_pred for r in found] == ["und", "und", "und", "aa"]
    assert found[0].score == 0 and found[0].languages == [] and 0.9 < found[3].score <= 1


def test_labelled_texts_without_letters_teach_nothing(spark):
    labelled = [(prose(lang, 80, i), lang) for lang in SYLLABLES for i in range(10)]
    silent = [("", "aa"), ("12 %% !", "bb"), (" \n", "dd"), ("7" * 300_000, "cc")]
    profiles = [
        {tuple(r) for r in language_profiles(spark.createDataFrame(rows, "text string, lang string")).collect()}
        for rows in (labelled, labelled + silent)
    ]
    assert profiles[0] == profiles[1]


def test_no_labelled_texts(spark):
    none = MixtureModel(language_profiles(spark.createDataFrame([], "text string, lang string")))
    assert none.shares("some text") == {}


def test_long_texts_need_little_more_memory_than_short_ones(spark):
    known = model(spark)
    passage = prose("aa", 3000, 5) + " " + prose("bb", 3000, 6) + " "

    def measured(text: str) -> tuple[dict, int]:
        tracemalloc.start()
        shares = known.shares(text)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return shares, peak

    (short, few), (long, many) = measured(passage * 10), measured(passage * 300)
    assert many - few < 6 * 300 * len(passage)
    assert short.keys() == long.keys() and all(abs(short[x] - long[x]) < 0.01 for x in short)
