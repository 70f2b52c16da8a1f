"""Quality filtering by weak supervision over simple rules, in DataFrame functions only."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrow import columns
from staylens.sources.checkpoints import durable

#: White space between words.
SPACE = r"[\x20\x09-\x0D]+"

#: Each rule: a measure, up to where it votes good, and from where it votes bad. Between, and where the measure is null, it abstains.
RULES = {
    "symbols_per_word": ("try_divide(n_symbols, n_words)", 0.05, 0.3),
    "capitals": ("try_divide(n_capitals, n_letters)", 0.2, 0.6),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.2, 0.4),
    "repeated_lines": ("if(n_lines >= 4, n_dup_lines / n_lines, null)", 0.1, 0.4),
    "marked_words": ("try_divide(n_marked, n_words)", 0.02, 0.2),
    "few_letters": ("1 - try_divide(n_letters, word_chars)", 0.1, 0.25),
    "word_length": ("abs(try_divide(word_chars, n_words) - 6)", 2.5, 6.0),
}


def judge_quality(docs: DataFrame, min_words: int = 50, most_repeated: int = 50, rounds: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decides which documents to keep from rules that vote good, bad or not at all.

    The rules' accuracies are unknown. Expectation-maximisation finds them from how the rules agree:
    a document is good with some probability, and each rule votes as its own table of chances says
    (Dawid and Skene, 1979). It runs over the counts of the vote patterns, of which there are at most
    3 to the number of rules. The posterior probability then decides, not whether all rules pass.

    Texts with fewer than `min_words` words, or more than `most_repeated` % of their words in
    repeated runs of three, fail at once. Returns for each row doc_id, the measures n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words and further ones, base_failed, good (the
    posterior) and kept. Null and empty texts have no words and fail.
    """
    measured = measures(columns(docs, id_col, text_col))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    votes = [F.when(F.expr(value) <= good, 1).when(F.expr(value) >= bad, -1).otherwise(0).alias(name) for name, (value, good, bad) in RULES.items()]
    voted = durable(measured.withColumn("base_failed", failed).select("*", F.array(*votes).alias("votes")))
    patterns = voted.where("n_words > 0").groupBy("votes").count().collect()
    prior, chances = fit_votes([(tuple(row["votes"]), row["count"]) for row in patterns], rounds)
    odds: Column = F.lit(math.log(prior / (1 - prior)))
    for i, table in enumerate(chances):
        vote = F.col("votes")[i]
        weight = {v: math.log(good / bad) for v, (good, bad) in table.items()}
        odds += F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(0.0)
    judged = voted.withColumn("good", F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-odds))).otherwise(0.0))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("good") >= 0.5))


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """The share of good documents, and each rule's chance of every vote if a document is good or bad.

    Abstaining says nothing about a document. A bad document breaks few of the rules, so the search
    starts from rules that nearly always pass good ones and notice a bad one in three. That settles
    which class is the good one, and a bad vote never speaks for a document.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    prior, right = 0.8, [[0.98, 0.35] for _ in range(n_rules)]
    for _ in range(rounds):
        weight = [[[10.0, 9.8], [10.0, 3.5]] for _ in range(n_rules)]  # votes and right votes, of good and bad
        good_mass, mass = 8.0, 10.0
        for votes, n in patterns:
            odds = prior / (1 - prior)
            for (good, bad), vote in zip(right, votes):
                odds *= good / (1 - bad) if vote == 1 else (1 - good) / bad if vote == -1 else 1.0
            p = odds / (1 + odds)
            good_mass, mass = good_mass + n * p, mass + n
            for own, vote in zip(weight, votes):
                if vote:
                    own[0][0] += n * p
                    own[1][0] += n * (1 - p)
                    own[0][1] += n * p * (vote == 1)
                    own[1][1] += n * (1 - p) * (vote == -1)
        prior = good_mass / mass
        right = [[min(0.999, hits / all_votes) for all_votes, hits in own] for own in weight]
        right = [[good, max(bad, 1 - good + 1e-3)] for good, bad in right]
    return prior, [{1: (good, 1 - bad), -1: (1 - good, bad)} for good, bad in right]


def measures(docs: DataFrame) -> DataFrame:
    """What the rules look at, for each row of doc_id and text.

    n_repeat_words counts the words in runs of three words that stand twice or more in the text.
    The runs' hashes are sorted together with their places, so that equal ones are neighbours, and
    the places of repeated ones are then added up in order without counting a word twice.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("text"), F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = split.select("doc_id", "text", "words", lines.alias("lines"))
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _left(SPACE).alias("word_chars"),
        _left(r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered(_repeated_places(F.col("words"))).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        _left(r"\P{L}+").alias("n_letters"),
        _left(r"\P{Lu}+").alias("n_capitals"),
        F.size(F.filter("words", lambda w: w.rlike("[!|#$%&*]$"))).cast("long").alias("n_marked"),
    )


def _left(pattern: str) -> Column:
    """How many characters are left of the text without the pattern."""
    return F.length(F.regexp_replace("text", pattern, "")).cast("long")


def _let(value: Column, body) -> Column:
    """Binds a value to a lambda variable, so that it is computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _repeated_places(words: Column) -> Column:
    """Where runs of three words begin that stand elsewhere in the text too, in order."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("run"), i.alias("place")))

    def repeated(ordered: Column) -> Column:
        def twice(run: Column, i: Column) -> Column:
            before, after = F.get(ordered, i - 1)["run"], F.get(ordered, i + 1)["run"]
            return F.coalesce(run["run"] == before, F.lit(False)) | F.coalesce(run["run"] == after, F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, twice), lambda run: run["place"]))

    return F.when(F.size(words) >= 3, _let(F.sort_array(runs), repeated)).otherwise(F.array().cast("array<int>"))


def _covered(places: Column) -> Column:
    """How many words lie in the runs of three that begin at the given places."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))

    def step(state: Column, at: Column) -> Column:
        return F.struct((state["n"] + F.least(F.lit(3), at - state["last"])).alias("n"), at.alias("last"))

    return F.aggregate(places, start, step, lambda state: state["n"])
