"""Finding personal data and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form. The words of
the same documents are then judged by how much they reveal: if a word keeps company with one address
all over the corpus, and hardly occurs elsewhere, leaving it in anywhere tells a reader what was removed.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscope.llm.common import row_identity, staged
from seiscope.operators.rows import with_computed
from seiscope.sources.tables import read_parquet

# A match starts where its run of characters does, or where the last match ended: each run is tried once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
WORD = r"\p{L}{3,}+"
MIN_CONTEXTS = 3
GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95
MOST_SENT = 100_000  # terms that are sent to every task, a few MB


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, spans: str) -> Column:
    return F.filter(spans, lambda s: _is_valid(kind, s["value"]))


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        number = lambda part: F.ltrim(part, F.lit("0"))
        return F.forall(F.split(value, r"\."), lambda p: (F.length(number(p)) < 3) | (F.length(number(p)) == 3) & (number(p) <= "255"))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def spans_of(text: Column, matches: Column, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """start, end (exclusive) and value of each of ``matches``, all that ``pattern`` finds in ``text``.

    With ``keep``, only values for which it holds are returned. Positions are code points, summed from the lengths of the matches and of what lies between.
    """
    empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        found = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        more = F.concat(done["found"], F.array(found))
        return F.struct(end.alias("at"), (F.when(keep(part["value"]), more).otherwise(done["found"]) if keep else more).alias("found"))

    parts = F.arrays_zip(between.alias("gap"), matches.alias("value"))
    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))
    return F.when(F.size(matches) > 0, F.aggregate(parts, start, add, lambda done: done["found"])).otherwise(empty)


def with_base_spans(docs: DataFrame) -> DataFrame:
    """Add one column of valid spans for each kind."""
    text = F.coalesce("text", F.lit(""))
    found = {
        f"{kind}_": F.when(F.contains(text, F.lit(NEEDED[kind])), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(
            F.array().cast("array<string>")
        )
        for kind, pattern in PATTERNS.items()
    }
    out = with_computed(docs, found)
    spans = {f"{kind}_spans": spans_of(text, F.col(f"{kind}_"), pattern) for kind, pattern in PATTERNS.items()}
    out = with_computed(out, spans).drop(*found)
    return out.withColumns({f"{k}_spans": _valid(k, f"{k}_spans") for k in PATTERNS})


def _outside_addresses(text: Column) -> Column:
    """``text`` with e-mail addresses blanked: their parts aren't words, and positions stay."""
    blanks = F.transform(F.regexp_extract_all(text, F.lit(PATTERNS["email"]), F.lit(0)), lambda m: F.repeat(F.lit(" "), F.length(m)))
    parts = F.arrays_zip(F.split(text, PATTERNS["email"], -1).alias("gap"), blanks.alias("blank"))
    joined = F.array_join(F.transform(parts, lambda p: F.concat(p["gap"], F.coalesce(p["blank"], F.lit("")))), "")
    return F.when(F.contains(text, F.lit("@")), joined).otherwise(text)


def _terms(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and term: a row for each distinct word of each text, in lower case."""
    words = with_computed(docs.where("text is not null"), {"words_": F.regexp_extract_all(_outside_addresses(F.col("text")), F.lit(WORD), F.lit(0))})
    return words.select(*columns, F.explode(F.array_distinct(F.transform("words_", lambda w: F.lower(w)))).alias("term"))


def _disclosure(n_docs: int) -> Column:
    mutual = F.log2(F.col("together") * n_docs / (F.col("n_entity") * F.col("n_term")))
    own = F.log2(F.lit(n_docs) / F.col("n_entity"))
    return F.when(own > 0, mutual / own).otherwise(0.0)


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """entity, term and disclosure, the share of the entity's information that the term gives away.

    ``found`` has the texts of ``docs`` with addresses or numbers, and their spans. Disclosure is the
    pointwise mutual information of term and entity over the documents that hold both, divided by the
    entity's own information. Pairs need ``MIN_CONTEXTS`` different texts, so that copies of one text
    prove nothing, and a disclosure of ``GENERALISE_FROM``. Terms too rare or too frequent for that are left
    out before pairs are made, which changes no result.
    """
    spans = F.concat(*[F.col(f"{k}_spans") for k in PATTERNS])
    entities = F.explode(F.array_distinct(F.transform(spans, lambda s: F.lower(s["value"])))).alias("entity")
    held = staged(found.select("text_", entities).groupBy("entity", "text_").agg(F.count("*").alias("n")), "entities")
    shared = held.groupBy("entity").agg(F.sum("n").alias("n_entity"), F.count("*").alias("texts")).where(F.col("texts") >= MIN_CONTEXTS)
    shared = staged(held.join(shared.drop("texts"), "entity"), "shared_entities")
    n_docs, most = docs.count(), shared.agg(F.max("n_entity")).first()[0] or 0
    counts = _terms(docs).groupBy("term").agg(F.count("*").alias("n_term"))
    counts = staged(counts.where(F.col("n_term").between(MIN_CONTEXTS, _most_documents(F.lit(most), n_docs))), "term_counts")
    texts = found.join(shared.select("text_").distinct(), "text_", "left_semi").select("text_", "text").dropDuplicates(["text_"])
    pairs = shared.join(_terms(texts, "text_").join(counts, "term"), "text_")
    pairs = pairs.where(F.col("n_term") <= _most_documents(F.col("n_entity"), n_docs)).groupBy("entity", "n_entity", "term", "n_term")
    pairs = pairs.agg(F.sum("n").alias("together"), F.count("*").alias("texts")).where(F.col("texts") >= MIN_CONTEXTS)
    return pairs.select("entity", "term", _disclosure(n_docs).alias("disclosure")).where(F.col("disclosure") >= GENERALISE_FROM)


def _most_documents(n_entity: Column, n_docs: int) -> Column:
    """In how many documents a term can be at most if it is to reveal an entity that ``n_entity`` documents hold.

    Both are together in no more documents than the entity is. The margin is for rounding.
    """
    return F.pow(n_entity, F.lit(GENERALISE_FROM)) * F.pow(F.lit(float(n_docs)), F.lit(1 - GENERALISE_FROM)) * (1 + 1e-9)


def _action_of(telling: DataFrame) -> Callable[[Column], Column]:
    """Look up a term's action (null for most terms) in a hash table that goes to every task with the plan.

    ``telling`` must be small. A map column would be searched from its start for each word.
    """
    n = max(telling.count(), 1)
    slot = lambda term: F.pmod(F.xxhash64(term), F.lit(n)).cast("int")
    held = telling.groupBy(slot(F.col("term")).alias("slot")).agg(F.collect_list(F.struct("term", "action")).alias("held"))
    slots = [[] for _ in range(n)]
    for row in held.collect():  # at most MOST_SENT terms
        slots[row.slot] = [h.asDict() for h in row.held]
    table = F.from_json(F.lit(json.dumps(slots)), "array<array<struct<term:string,action:string>>>")
    return lambda term: F.try_element_at(F.filter(F.get(table, slot(term)), lambda h: h["term"] == term), F.lit(1))["action"]


def _marked(docs: DataFrame, telling: DataFrame) -> DataFrame:
    """id_, text_ and terms: every occurrence in ``docs`` of the terms of ``telling`` (term, action).

    Up to ``MOST_SENT`` terms are sent to the texts, which then stay where they are. More terms are
    joined to the words of all texts.
    """
    texts = docs.select("text", *[c.alias(n) for n, c in row_identity().items()])
    if telling.count() <= MOST_SENT:
        sent = _action_of(telling)
        held = _with_words(texts.where("text is not null"))
        known = F.filter(F.array_distinct(F.transform("words_", lambda w: F.lower(w))), lambda w: sent(w).isNotNull())
        held = with_computed(held, {"known_": known}).where(F.size("known_") > 0)
        held = held.withColumn("actions", F.map_from_arrays("known_", F.transform("known_", sent)))
    else:
        own = _terms(texts, "id_", "text_").join(telling, "term").groupBy("id_", "text_")
        own = staged(own.agg(F.map_from_entries(F.collect_set(F.struct("term", "action"))).alias("actions")), "own_terms")
        held = _with_words(texts.join(own, ["id_", "text_"]))
    action = lambda value: F.element_at("actions", F.lower(value))
    spans = spans_of(F.col("outside_"), F.col("words_"), WORD, lambda value: F.map_contains_key("actions", F.lower(value)))
    held = with_computed(held, {"spans_": spans})
    terms = F.transform("spans_", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), action(s["value"]).alias("action")))
    return staged(held.select("id_", "text_", terms.alias("terms")), "marked_terms").dropDuplicates(["id_", "text_"])


def _with_words(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by outside_, the text with addresses blanked, and words_, its words in order."""
    held = with_computed(texts, {"outside_": _outside_addresses(F.col("text"))}).drop("text")
    return with_computed(held, {"words_": F.regexp_extract_all("outside_", F.lit(WORD), F.lit(0))})


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in ``docs`` (doc_id, text): a column of spans per kind, and ``terms``.

    ``terms`` holds the start, end and action (``generalise`` or ``remove``) of each word that
    discloses at least ``GENERALISE_FROM`` of an address or number anywhere in ``docs``. Every row of ``docs`` gives
    a row; a null text is empty. Also returns id_ and text_, which name the row's text.
    """
    found = with_base_spans(docs.select("doc_id", "text").withColumns(row_identity()))
    any_span = F.greatest(*[F.size(f"{k}_spans") for k in PATTERNS]) > 0
    found = staged(found.withColumn("text", F.when(any_span, F.col("text"))), "personal_data")
    action = F.when(F.max("disclosure") >= REMOVE_FROM, "remove").otherwise("generalise")
    telling = revealing_terms(docs, found.where("text is not null")).groupBy("term").agg(action.alias("action"))
    terms = _marked(docs, staged(telling, "revealing_terms"))
    none = F.expr("cast(array() as array<struct<start:int,end:int,action:string>>)")
    return found.drop("text").join(terms, ["id_", "text_"], "left").withColumn("terms", F.coalesce("terms", none))


def sanitised(docs: DataFrame) -> DataFrame:
    """doc_id and text with each address or number replaced by its kind in angle brackets.

    Revealing terms are replaced by ``<term>`` or removed. Where spans overlap, the first one counts
    and the others only widen what is taken out.
    """
    spans = personal_data(docs)

    def labelled(column: str, label: str) -> Column:
        gone = lambda s: F.when(s["action"] == "remove", "").otherwise(label) if column == "terms" else F.lit(label)
        return F.transform(column, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), gone(s).alias("label")))

    base = [labelled(f"{k}_spans", f"<{k}>") for k in PATTERNS]
    terms = labelled("terms", "<term>")
    spans = spans.select("id_", "text_", F.sort_array(F.concat(*base, terms)).alias("spans_")).where(F.size("spans_") > 0)
    texts = docs.select("doc_id", "text", *[c.alias(n) for n, c in row_identity().items()])
    joined = texts.join(spans.dropDuplicates(["id_", "text_"]), ["id_", "text_"], "left")

    def replace(done: Column, s: Column) -> Column:
        new = F.concat(done["out"], F.substring("text", done["at"] + 1, s["start"] - done["at"]), s["label"])
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], new).otherwise(done["out"]).alias("out")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring("text", done["at"] + 1, F.length("text")))
    return joined.select("doc_id", F.when(F.col("spans_").isNull(), F.col("text")).otherwise(F.aggregate("spans_", start, replace, rest)).alias("text"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every row of ``documents``: counts per kind, and all spans as text."""
    found = personal_data(read_parquet(spark, data_dir, "documents"))
    written = lambda column, kind: F.transform(column, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    base = F.concat(*[written(f"{k}_spans", k) for k in PATTERNS])
    return found.select(
        "doc_id",
        *[F.size(f"{k}_spans").cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, written("terms", "term")), ",").alias("spans"),
    )
