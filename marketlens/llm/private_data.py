"""Personal data in texts: patterns with checks, then identifiers learned from context.

Email addresses, IP addresses, card numbers and phone numbers are found by
their form. They seed a search for identifiers that the forms miss: the words
around seeds are patterns, patterns and the identifiers in their place make a
graph, and its two sides score each other in turn. An identifier that stands
where confident patterns expect one is reported as their kind.

Everything is built from SQL functions; positions count code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import keeping_columns, staged, whole_text

KINDS = ("email", "ip", "card", "phone")
# Possessive and anchored at the start of a run, so that long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
# Runs of identifier characters with a digit or an at sign, and groups of digits after spaces.
TOKEN = (r"(?<![A-Za-z0-9@._%+-])(?:\([0-9]++\)\x20?+)?+(?=[A-Za-z._%+-]*+[0-9@])(?:[._%+-]*+[A-Za-z0-9@]++)++"
         r"(?:\x20[0-9]{2,}+(?:[.-][0-9]++)*+)*+")
SPAN = "struct<kind:string,start:bigint,end:bigint,first:bigint,last:bigint>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def add(total, i):
        doubled = F.substring(number, F.length(number) - i + 1, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return total + doubled - F.when(doubled > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The check that a match of this kind has to pass."""
    if kind == "ip":
        return value.rlike(IP)
    if kind == "card":
        return F.when(F.length(digits(value)).between(14, 19), passes_luhn(digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(True)


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_blocks(items: Column, size: int = 256) -> Column:
    """An array cut into arrays of up to ``size`` items.

    Appending to an array copies it, and a search reads it whole. Done block by block,
    both stay cheap for any number of items.
    """
    return bound(items, lambda held: F.transform(
        F.sequence(F.lit(0), F.floor((F.greatest(F.size(held), F.lit(1)) - 1) / size)),
        lambda i: F.slice(held, (i * size + 1).cast("int"), F.lit(size))))


def folded(items: Column, start: dict[str, Column], step, item: str) -> Column:
    """What ``step(state, item)`` gathers in ``state["found"]`` from all items in order.

    ``start`` has the other fields of the state.
    """
    empty = F.array().cast(f"array<{item}>").alias("found")

    def through(state, block):
        carried = [state[name].alias(name) for name in start]
        return bound(F.aggregate(block, F.struct(*carried, empty), step), lambda done: F.struct(
            *[done[name].alias(name) for name in start], F.array_append(state["found"], done["found"]).alias("found")))

    first = F.struct(*[value.alias(name) for name, value in start.items()], F.array().cast(f"array<array<{item}>>").alias("found"))
    return F.aggregate(in_blocks(items), first, through, lambda state: F.flatten(state["found"]))


def located(text: Column, pattern: str, make, item: str) -> Column:
    """Matches of ``pattern`` in order, as ``make(match, start, first byte, before, after)``.

    Splitting by the pattern gives the stretches between matches; summing the
    lengths of both gives the positions. ``make`` may return null to drop a match.
    """
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), between.alias("before"),
        F.slice(between, 2, F.greatest(F.size(between), F.lit(1))).alias("after"),
    )

    def step(state, part):
        start = state["at"] + F.length(part["before"])
        first = state["byte"] + F.octet_length(part["before"])
        made = make(part["match"], start, first, part["before"], part["after"])
        return F.struct(
            (start + F.coalesce(F.length(part["match"]), F.lit(0))).alias("at"),
            (first + F.coalesce(F.octet_length(part["match"]), F.lit(0))).alias("byte"),
            F.when(part["match"].isNull() | made.isNull(), state["found"])
            .otherwise(F.array_append(state["found"], made)).alias("found"),
        )

    return folded(parts, {"at": F.lit(0).cast("long"), "byte": F.lit(0).cast("long")}, step, item)


def base_spans(text: Column) -> Column:
    """Spans of the four kinds, by start and then by kind as listed."""
    def of(kind):
        def make(match, start, first, before, after):
            return F.when(is_valid(kind, match), F.struct(
                F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"),
                first.alias("first"), (first + F.octet_length(match)).alias("last")))
        sign = {"email": "@", "phone": "+"}.get(kind)
        present = text.contains(sign) if sign else text.rlike("[0-9]")
        return F.when(present, located(text, PATTERNS[kind], make, SPAN)).otherwise(F.array().cast(f"array<{SPAN}>"))
    return in_order(F.concat(*map(of, KINDS)))


def in_order(spans: Column) -> Column:
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    sign = lambda a, b: F.when(a < b, -1).when(a > b, 1)
    return F.array_sort(spans, lambda a, b: F.coalesce(
        sign(a["start"], b["start"]), sign(rank(a), rank(b)), sign(a["end"], b["end"]), F.lit(0)))


def places(text: Column, known: Column, reach: int = 64) -> Column:
    """Known spans and other tokens, with the patterns that the words around them make.

    Tokens have at least six characters, and an at sign or four digits; years and
    amounts would only make the graph larger.

    A pattern is made of whole words within ``reach`` bytes and says nothing about
    the identifier itself, so one of another form can stand in the same place.
    """
    def token(match, start, first, before, after):
        telling = match.contains("@") | (F.length(digits(match)) >= 4)
        return F.when(telling & (F.length(match) >= 6), F.struct(
            F.lit(None).cast("string").alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"),
            first.alias("first"), (first + F.octet_length(match)).alias("last")))

    tokens = F.when(text.rlike("[0-9]{2}|@"), located(text, TOKEN, token, SPAN)).otherwise(F.array().cast(f"array<{SPAN}>"))
    reached = lambda spans: F.struct(
        F.get(spans, F.lit(0))["start"].alias("start"), F.array_max(F.transform(spans, lambda s: s["end"])).alias("end"), spans.alias("spans"))
    meets = lambda s, t: (s["start"] < t["end"]) & (s["end"] > t["start"])
    others = bound(F.transform(in_blocks(known), reached), lambda blocks: F.filter(
        tokens, lambda t: ~F.exists(blocks, lambda b: F.when(meets(b, t), F.exists(b["spans"], lambda s: meets(s, t))).otherwise(False))))
    # Of overlapping known spans the first one stands for the place.
    apart = F.filter(known, lambda s, i: (i == 0) | (s["start"] >= F.get(known, i - 1)["end"]))

    def around(source):
        cut = lambda first, length: F.substring(source, (first + 1).cast("int"), length.cast("int")).cast("string")
        words = lambda side: F.trim(F.lower(F.regexp_replace(F.regexp_replace(side, r"\s+", " "), "[0-9]+", "0")))

        def place(s):
            left = words(cut(F.greatest(s["first"] - reach, F.lit(0)), F.least(s["first"], F.lit(reach))))
            right = F.substring_index(words(cut(s["last"], F.lit(reach))), " ", 1)
            return F.struct(
                s.alias("span"), cut(s["first"], s["last"] - s["first"]).alias("value"),
                F.array_compact(F.array(
                    F.when(left != "", F.concat(F.substring_index(left, " ", -2), F.lit(" _"))),
                    F.when((left != "") | (right != ""), F.concat(F.substring_index(left, " ", -1), F.lit(" _ "), right)),
                )).alias("patterns"))
        return F.transform(F.concat(apart, others), place)

    # The lambda's variable holds the bytes once, however many places there are.
    return F.get(F.transform(F.array(text.cast("binary")), around), F.lit(0))


def learned_identifiers(places: DataFrame, rounds: int, confidence: float, support: int) -> DataFrame:
    """Score patterns and identifiers in turn; return ``value`` and ``kind`` of new ones.

    ``places`` has ``value``, ``pattern`` and ``seed`` (a kind or null). A
    pattern's score for a kind is the mean score of the identifiers in its
    place, counting one more that scores 0. It needs ``support`` identifiers that are
    seeds or were learned with ``confidence``, so learned ones lead to new patterns.
    """
    edges = staged(places.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pattern-graph")
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n"), F.count("seed").alias("seeds")).where(
        (F.col("n") > support) & (F.col("n") > F.col("seeds")))
    # Patterns without an unknown identifier, or with few identifiers at all, can teach nothing.
    useful = staged(edges.join(sizes, "pattern"), "useful-patterns")
    unknown = useful.where("seed is null").select("pattern", "value")
    known = useful.where("seed is not null").select("pattern", "n", F.col("seed").alias("kind"), F.lit(1.0).alias("score"))
    scores = None
    for _ in range(rounds):
        evidence = known
        if scores is not None:
            again = useful.where("seed is null").select("pattern", "value", "n").join(scores, "value")
            evidence = known.unionByName(again.select("pattern", "n", "kind", "score"))
        sure = F.count(F.when(F.col("score") >= confidence, 1))
        patterns = evidence.groupBy("pattern", "kind").agg(
            (F.sum("score") / (F.first("n") + 1)).alias("score"), sure.alias("sure")).where(F.col("sure") >= support)
        scores = staged(
            unknown.join(patterns, "pattern").groupBy("value").agg(
                F.max_by("kind", F.struct("score", "kind")).alias("kind"), F.max("score").alias("score")),
            "identifier-scores",
        )
    return scores.where(F.col("score") >= confidence).select("value", "kind")


@keeping_columns("text", new=("base_spans", "spans"))
def find_private_data(
    docs: DataFrame, keep_text: bool = True, rounds: int = 3, confidence: float = 0.8, support: int = 5
) -> DataFrame:
    """Add ``base_spans`` and ``spans`` (the base ones and those learned from context).

    A span has its kind, start and end in code points, and first and last byte.
    A null text counts as empty and has no spans. Rows are told apart by a number
    of their own, so repeated or null ids do no harm. Input columns named like
    the new ones give way; ``keep_text=False`` leaves the text out.
    """
    text = whole_text()
    rows = docs.withColumns({
        "base_spans": base_spans(text), "_row": F.monotonically_increasing_id(),
    }).withColumn("_places", places(text, F.col("base_spans")))
    rows = staged(rows if keep_text else rows.drop("text"), "private-data")

    found = rows.select("_row", F.explode("_places").alias("p")).select("_row", "p.*", F.col("p.span.kind").alias("seed"))
    learned = learned_identifiers(
        found.select("value", "seed", F.explode("patterns").alias("pattern")), rounds, confidence, support)
    new = found.where("seed is null").join(learned, "value").groupBy("_row").agg(
        F.collect_list(F.struct("kind", "span.start", "span.end", "span.first", "span.last")).alias("_new"))
    joined = rows.join(new, "_row", "left")
    spans = in_order(F.concat("base_spans", F.coalesce("_new", F.array().cast(f"array<{SPAN}>"))))
    return joined.withColumn("spans", spans).drop("_row", "_places", "_new")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets.

    Of overlapping spans the first is named and the rest of the others goes with it.
    """
    def step(source):
        def cut(state, span):
            gap = F.substring(source, state["at"] + 1, F.greatest(span["first"] - state["at"], F.lit(0)).cast("int"))
            return F.struct(
                F.greatest(state["at"], span["last"]).cast("int").alias("at"),
                F.when(span["first"] < state["at"], state["found"]).otherwise(
                    F.array_append(state["found"], F.concat(gap.cast("string"), F.lit("<"), span["kind"], F.lit(">")))
                ).alias("found"))
        return cut

    def whole(source):
        rest = F.substring(source, F.array_max(F.transform(spans, lambda s: s["last"])).cast("int") + 1, F.octet_length(source))
        return F.concat(F.array_join(folded(spans, {"at": F.lit(0)}, step(source), "string"), ""), rest.cast("string"))

    # The lambda's variable holds the bytes once, however many spans there are.
    return F.when(F.size(spans) == 0, text).otherwise(F.get(F.transform(F.array(text.cast("binary")), whole), F.lit(0)))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
