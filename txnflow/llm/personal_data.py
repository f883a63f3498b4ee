"""Personal data in texts: fixed formats, and identifiers learned from their contexts.

E-mail addresses, IPv4 addresses, card numbers and international phone numbers
are found by format.  They seed a search for identifiers in other formats, such
as phone numbers without a country code:

* Looser number and address forms are candidates.
* The words around an identifier are its lexical patterns.
* Patterns and identifiers form a graph.  Round by round, a pattern's score for
  a kind is the share of its identifiers believed to be of that kind, damped for
  rare patterns, and an identifier's score combines those of its patterns.
* Candidates with a high final score are reported: written-out addresses as
  e-mail, numbers of 13 digits or more as cards, and shorter ones as phones.

Positions count code points; an end is exclusive.  A null text counts as empty,
repeated rows are searched one by one, and every row gives a result.  All work
is done by built-in functions; quantifiers are possessive, so the matching time
stays linear in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.stored import stored

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "A-Za-z0-9._%+-"
FORMATS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Numbers of seven digits or more, and addresses that spell out "at".
LOOSE = (r"(?<![\p{L}\p{N}._-])(?:\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}(?![0-9])"
         r"|[\p{L}\p{N}._-]++\x20?[\[(]at[\])]\x20?[\p{L}\p{N}-]++(?:\x20?[\[(]dot[\])]\x20?[\p{L}\p{N}-]++|\.[\p{L}\p{N}-]++)++)")
CANDIDATE = len(KINDS)
CONTEXT_CHARS = 40


def _digits(value: Column) -> Column:
    return F.translate(value, " ().-+", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts twice, with its digits summed; the total is a multiple of ten."""
    from_right = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(from_right, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match of a kind's format is a real one."""
    part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
    digits = _digits(value)
    return (F.when(kind == 1, value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == 2, F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False))
            .when(kind == 3, F.length(digits).between(9, 15)).otherwise(True))


def _matches(texts: DataFrame) -> DataFrame:
    """Every match of every format: ``row``, ``doc_id``, ``kind``, ``start``, ``end``, ``value`` and the text around it.

    Rows without a match give one row with null ``kind``.
    """
    found = texts
    for i, pattern in enumerate((*FORMATS.values(), LOOSE)):
        found = found.withColumn(f"m{i}", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    found = found.select("*", *[F.when(F.size(f"m{i}") > 0, F.split("text", pattern, -1)).alias(f"p{i}")
                                for i, pattern in enumerate((*FORMATS.values(), LOOSE))])

    def listed(i: int) -> Column:
        between = F.col(f"p{i}")
        return F.transform(f"m{i}", lambda value, n: F.struct(
            F.lit(i).alias("kind"), n.alias("n"), value.alias("value"), F.char_length(F.get(between, n)).alias("gap"),
            F.right(F.get(between, n), F.lit(CONTEXT_CHARS)).alias("before"), F.left(F.get(between, n + 1), F.lit(CONTEXT_CHARS)).alias("after")))

    each = found.select("row", "doc_id", F.explode_outer(F.concat(*[listed(i) for i in range(CANDIDATE + 1)])).alias("m")).select("row", "doc_id", "m.*")
    # the text up to the end of a match is made of the gaps and matches so far
    upto = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.char_length("value")
    return (each.withColumn("end", F.sum(F.col("gap") + length).over(upto)).withColumn("start", F.col("end") - length)
            .withColumn("kind", F.when(_valid(F.col("kind"), F.col("value")), F.col("kind"))).drop("n", "gap"))


def _new_candidates(matches: DataFrame) -> DataFrame:
    """Loose matches that touch no match of a fixed format, with the kind that they would be."""
    fixed = F.col("kind") < CANDIDATE
    earlier = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    return (matches.where("kind is not null")
            .withColumn("last_end", F.max(F.when(fixed, F.col("end"))).over(earlier))
            .withColumn("next_start", F.min(F.when(fixed, F.col("start"))).over(later))
            .where((F.col("kind") == CANDIDATE) & (F.coalesce("last_end", F.lit(0)) <= F.col("start"))
                   & (F.coalesce("next_start", F.col("end")) >= F.col("end")))
            .withColumn("likely", F.when(F.col("value").rlike("(?i)[a-z]"), 0).when(F.length(_digits(F.col("value"))) >= 13, 2).otherwise(3))
            .where(F.when(F.col("likely") == 2, _passes_luhn(_digits(F.col("value")))).otherwise(True))  # a card number that fails its check is none
            .drop("last_end", "next_start"))


def _patterns() -> Column:
    """Lexical patterns of a match: the word before it, the two words before it, and the words on both sides."""
    left = F.lower(F.regexp_extract("before", r"(\S+)\s*$", 1))
    two = F.lower(F.regexp_extract("before", r"(\S+\s+\S+)\s*$", 1))
    right = F.lower(F.regexp_extract("after", r"^\s*(\S+)", 1))
    return F.filter(F.array(F.when(left != "", F.concat(F.lit("1 "), left)), F.when(two != "", F.concat(F.lit("2 "), two)),
                            F.when((left != "") & (right != ""), F.concat_ws(" ", F.lit("3"), left, right))), lambda p: p.isNotNull())


def discover(matches: DataFrame, rounds: int = 3, least_score: float = 0.9, damping: float = 2.0) -> DataFrame:
    """Candidates that the contexts of known identifiers reveal, with the ``kind`` that they are."""
    candidates = stored(_new_candidates(matches), "candidates")
    known = matches.where(F.col("kind") < CANDIDATE).withColumn("likely", F.col("kind"))
    edges = stored(known.unionByName(candidates)
                   .select(F.explode(_patterns()).alias("pattern"), F.xxhash64("value").alias("instance"),
                           F.col("likely").alias("kind"), (F.col("kind") < CANDIDATE).alias("known")).distinct(), "pattern-edges")
    n_instances = edges.groupBy("pattern").agg(F.count_distinct("instance").alias("n"))
    seeds = edges.where("known").select("pattern", "kind", F.lit(1.0).alias("belief"))
    unsure = edges.where("not known").drop("known")
    beliefs = seeds
    for _ in range(rounds):
        patterns = (beliefs.groupBy("pattern", "kind").agg(F.sum("belief").alias("belief")).join(n_instances, "pattern")
                    .select("pattern", "kind", (F.col("belief") / (F.col("n") + damping)).alias("score")))
        # an identifier is doubted only as far as all its patterns are
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(1e-9)))))
        scores = stored(unsure.join(patterns, ["pattern", "kind"]).groupBy("instance", "kind").agg((1 - doubt).alias("belief")), "identifier-scores")
        beliefs = seeds.union(unsure.join(scores, ["instance", "kind"]).select("pattern", "kind", "belief"))
    found = scores.where(F.col("belief") >= least_score).select("instance", F.col("kind").alias("likely"))
    return (candidates.withColumn("instance", F.xxhash64("value")).join(found, ["instance", "likely"])
            .select("row", "doc_id", F.col("likely").alias("kind"), "start", "end"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` with two sorted lists of (kind, start, end): ``base`` by format and ``spans`` with the learned ones too."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    matches = stored(_matches(texts), "identifiers")
    fixed = matches.select("row", "doc_id", F.when(F.col("kind") < CANDIDATE, F.col("kind")).alias("kind"), "start", "end", F.lit(False).alias("learned"))
    both = fixed.union(discover(matches).withColumn("learned", F.lit(True)))
    span = F.struct("kind", "start", "end")
    return (both.groupBy("row", "doc_id")
            .agg(F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull() & ~F.col("learned"), span))).alias("base"),
                 F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull(), span))).alias("spans"))
            .drop("row"))


def spans_text(spans: str) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def kind_count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
