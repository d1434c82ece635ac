"""Case-index operators: stored documents, field postings, search and upserts.

Terms are maximal runs of Unicode letters and digits of the lower-cased field value;
entity arrays are indexed in their rendered ``[a,b]`` form. Matching is unranked
unless ``ranked_search`` is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.text import format_entity_list, index_terms
from scriptorium.functions.toplists import best_documents, field_hits
from scriptorium.session import checkpointed, written

INDEX_FIELDS = ["id", "austlii", "name", "catchphrases", "sentences", "person", "location", "organization"]
ENTITY_FIELDS = ["person", "location", "organization"]


def field_text(name: str) -> Column:
    return format_entity_list(F.col(name)) if name in ENTITY_FIELDS else F.col(name)


def field_values(docs: DataFrame, fields: Sequence[str] = INDEX_FIELDS) -> DataFrame:
    """Unpivots documents to ``id, field, value`` text."""
    pairs = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), field_text(f).alias("value")) for f in fields]))
    return docs.select(F.col("id").alias("doc"), pairs).withColumnRenamed("doc", "id")


def build_inverted_index(docs: DataFrame, fields: Sequence[str] = INDEX_FIELDS) -> DataFrame:
    """Postings ``field, term, id, tf``: one row per term occurring in a field of a document."""
    terms = field_values(docs, fields).select("field", F.explode(index_terms(F.col("value"))).alias("term"), "id")
    return terms.groupBy("field", "term", "id").agg(F.count(F.lit(1)).alias("tf"))


def term_document_frequency(postings: DataFrame) -> DataFrame:
    """Per field and term: documents containing it and total occurrences."""
    return postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("documents"),
                                                 F.sum("tf").alias("occurrences"))


# What makes two searches the same: where, for which terms, and whether all must occur.
QUERY = ["scope", "terms", "match_all"]
ALL_FIELDS = "*"


def search_queries(requests: DataFrame, fields: Sequence[str] = INDEX_FIELDS) -> DataFrame:
    """``request_id`` and the columns of ``QUERY``. ``scope`` is a field, ``*`` for all of
    them (null field), or null where the field is unknown, which matches nothing. Terms
    are distinct and sorted; a search without terms matches nothing."""
    terms = F.array_sort(F.array_distinct(index_terms(F.col("query"))))
    scope = F.when(F.col("field").isNull(), ALL_FIELDS).when(F.col("field").isin(*fields), F.col("field"))
    match_all = F.coalesce((F.lower(F.col("match")) == "all") & (F.size(terms) > 1), F.lit(False))
    return requests.select("request_id", scope.alias("scope"), terms.alias("terms"), match_all.alias("match_all"))


def _query_terms(queries: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Each distinct search once for every field and term that it looks up."""
    distinct = queries.where(F.col("scope").isNotNull()).select(*QUERY).distinct()
    every = F.array(*[F.lit(f) for f in fields])
    looked_in = F.when(F.col("scope") == ALL_FIELDS, every).otherwise(F.array("scope"))
    return distinct.select(*QUERY, F.explode(looked_in).alias("field")).select(
        *QUERY, "field", F.explode("terms").alias("term"))


def number_documents(postings: DataFrame) -> DataFrame:
    """``id, number``: the documents counted from 1 in the order of their ids.

    The ids are sorted once over all tasks; only the size of each sorted part reaches the driver."""
    ids = postings.select("id").distinct().orderBy("id").select("id", F.spark_partition_id().alias("part"))
    ids = checkpointed(ids)
    before, total = [], 0
    for part, n in sorted(ids.groupBy("part").count().collect()):
        before.append((part, total))
        total += n
    starts = F.broadcast(ids.sparkSession.createDataFrame(before, "part int, before long"))
    within = F.row_number().over(Window.partitionBy("part").orderBy("id"))
    return checkpointed(ids.withColumn("within", within).join(starts, "part").select(
        "id", (F.col("before") + F.col("within")).alias("number")))


def term_bitmaps(postings: DataFrame, numbers: DataFrame, asked: DataFrame) -> DataFrame:
    """``field, term, block, bits`` of the terms that are looked up: the numbers of the documents
    that hold a term in a field, as one bitmap for each block of 32,768 documents."""
    found = postings.select("field", "term", "id").join(asked.select("field", "term").distinct(), ["field", "term"])
    return found.join(numbers, "id").groupBy("field", "term", F.bitmap_bucket_number("number").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))


def _matches(bitmaps: DataFrame, asked: DataFrame) -> DataFrame:
    """``QUERY, block, bits``: the documents that match each distinct search.

    A term's bitmaps of all searched fields are united once for each scope, then those of a search's
    terms are united or intersected. So a search costs its terms times the blocks, not its matches."""
    scoped = bitmaps.join(asked.select("scope", "field", "term").distinct(), ["field", "term"])
    scoped = scoped.groupBy("scope", "term", "block").agg(F.bitmap_or_agg("bits").alias("bits"))
    found = scoped.join(asked.select(*QUERY, "term").distinct(), ["scope", "term"]).groupBy(*QUERY, "block").agg(
        F.bitmap_or_agg("bits").alias("some"), F.bitmap_and_agg("bits").alias("every"), F.count(F.lit(1)).alias("n"))
    bits = F.when(~F.col("match_all"), F.col("some")).when(F.col("n") == F.size("terms"), F.col("every"))
    return found.select(*QUERY, "block", bits.alias("bits")).where(F.bitmap_count("bits") > 0)


BLOCK = 32_768  # documents of a bitmap


def _first_numbers(matches: DataFrame, most: int) -> DataFrame:
    """``QUERY, number``: the ``most`` smallest document numbers of each bitmap, read from its first
    hexadecimal digits that are not zero. Each byte has its upper four bits first, so one more is read."""
    start = F.regexp_extract(F.hex("bits"), f"^(?:0*[1-9A-F]){{1,{most + 1}}}", 0)
    digits = matches.select(*QUERY, "block", F.regexp_extract_all(start, F.lit("0*[1-9A-F]"), F.lit(0)).alias("runs"))

    def set_bits(run: Column, i: Column) -> Column:
        digit = F.conv(F.right(run, F.lit(1)), 16, 10).cast("int")
        place = F.length(F.array_join(F.slice("runs", F.lit(1), i + 1), "")) - 1
        first = (F.col("block") - 1) * BLOCK + F.floor(place / 2) * 8 + F.when(place % 2 == 0, 4).otherwise(0)
        return F.transform(F.filter(F.sequence(F.lit(0), F.lit(3)), lambda b: F.getbit(digit, b) == 1), lambda b: first + b + 1)

    numbers = F.slice(F.array_sort(F.flatten(F.transform("runs", set_bits))), 1, most)
    return digits.select(*QUERY, F.explode(numbers).alias("number"))


def search_index(postings: DataFrame, requests: DataFrame, page: int = 10,
                 fields: Sequence[str] = INDEX_FIELDS) -> DataFrame:
    """One row per request: ``hits`` and ``first_ids``, the ``page`` smallest matching ids.

    Every distinct search is answered once, on bitmaps of document numbers. The first page uses
    ``row_number() <= page``, which Spark plans as a group limit applied before and after
    the shuffle, so no full hit list is collected."""
    queries = search_queries(requests, fields)
    asked = _query_terms(queries, fields)
    numbers = number_documents(postings)
    matches = checkpointed(_matches(term_bitmaps(postings, numbers, asked), asked))
    return _first_pages(queries, matches, numbers, page)


def _first_pages(queries: DataFrame, matches: DataFrame, numbers: DataFrame, page: int) -> DataFrame:
    """``hits`` and ``first_ids`` of each row of ``queries``, beside its columns that are not in ``QUERY``."""
    hits = matches.groupBy(*QUERY).agg(F.sum(F.bitmap_count("bits")).alias("hits"))
    order = Window.partitionBy(*QUERY).orderBy("number")
    first = (_first_numbers(matches, page).withColumn("rn", F.row_number().over(order)).where(F.col("rn") <= page).join(numbers, "number")
             .groupBy(*QUERY).agg(F.array_sort(F.collect_list("id")).alias("first_ids")))
    return queries.join(hits.join(first, QUERY), QUERY, "left").select(
        *[c for c in queries.columns if c not in QUERY], F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        F.coalesce("first_ids", F.array().cast("array<string>")).alias("first_ids"))


WILDCARDS = {"prefix": ("", "*"), "suffix": ("*", ""), "infix": ("*", "*")}


def _pattern(form: str, piece: Column) -> Column:
    before, after = WILDCARDS[form]
    return F.concat(F.lit(before), piece, F.lit(after))


def _fitting_terms(terms: DataFrame, pieces: DataFrame) -> DataFrame:
    """``term, pattern``: which index terms each piece of a word fits, and in which form.

    Terms are cut into all their parts that are as long as some piece, which are then joined by
    equality. Only the different lengths of the pieces reach the driver."""
    lengths = sorted(n for n, in pieces.select(F.length("piece")).distinct().collect())
    if not lengths:
        return terms.select("term", F.lit("").alias("pattern")).where(F.lit(False))
    size = F.length("term")

    def parts(n: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), size - n + 1), lambda start: F.struct(
            F.substring("term", start, n).alias("piece"), (start == 1).alias("prefix"), (start + n > size).alias("suffix"),
            F.lit(True).alias("infix")))

    short_enough = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= size)
    found = terms.select("term", F.inline(F.flatten(F.transform(short_enough, parts)))).join(pieces, "piece")
    patterns = F.array_compact(F.array(*[F.when(F.col(form), _pattern(form, F.col("piece"))) for form in WILDCARDS]))
    return found.select("term", F.explode(patterns).alias("pattern")).distinct()


def wildcard_search(postings: DataFrame, requests: DataFrame, page: int = 10,
                    fields: Sequence[str] = INDEX_FIELDS) -> DataFrame:
    """``request_id, form, hits, first_ids``: the search of ``search_index`` with terms that only have to
    begin (``prefix``), end (``suffix``) or stand anywhere (``infix``) in a word of the document.

    Each such pattern gets bitmaps like a term, united from those of the index terms that it fits."""
    def patterns(form: str) -> Column:
        return F.struct(F.lit(form).alias("form"), F.transform("terms", lambda t: _pattern(form, t)).alias("terms"))

    forms = F.array(*map(patterns, WILDCARDS))
    queries = search_queries(requests, fields).select("request_id", "scope", "match_all", F.inline(forms))
    asked = checkpointed(_query_terms(queries, fields))
    wanted = asked.select("field", F.col("term").alias("pattern")).distinct()
    fitting = _fitting_terms(postings.select("term").distinct(), wanted.select(F.translate("pattern", "*", "").alias("piece")).distinct())
    fitting = checkpointed(fitting.join(wanted, "pattern").join(postings.select("field", "term").distinct(), ["field", "term"]))
    numbers = number_documents(postings)
    bitmaps = (term_bitmaps(postings, numbers, fitting).join(fitting, ["field", "term"])
               .groupBy("field", F.col("pattern").alias("term"), "block").agg(F.bitmap_or_agg("bits").alias("bits")))
    return _first_pages(queries, checkpointed(_matches(bitmaps, asked)), numbers, page)


DOCUMENTS_AT_ONCE = 16_384  # documents in which a task looks
SEARCHES_AT_ONCE = 500_000  # searches that it answers from them


def _numbered_searches(queries: DataFrame, fields: Sequence[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each distinct search with a number (``search``); a ``key`` for each field and term looked up, whose
    remainder by the number of fields is the field's place; and ``search, match_all, terms``, each term a list of keys."""
    searches = written(queries.where(F.col("scope").isNotNull() & (F.size("terms") > 0)).select(*QUERY).distinct()
                       .withColumn("search", F.monotonically_increasing_id()))
    asked = _query_terms(searches, fields)
    place = F.array_position(F.array(*map(F.lit, fields)), F.col("field")) - 1
    keys = written(asked.select("field", "term").distinct().withColumn(
        "key", F.monotonically_increasing_id() * len(fields) + place))
    terms = (asked.join(searches, QUERY).join(keys, ["field", "term"]).groupBy("search", "match_all", "term")
             .agg(F.array_sort(F.collect_list("key")).alias("keys"))
             .groupBy("search", "match_all").agg(F.array_sort(F.collect_list("keys")).alias("terms")))
    return searches, keys, terms


def _by_block(terms: DataFrame, found: DataFrame, n_documents: int, answer: Callable, schema: str) -> DataFrame:
    """What ``answer`` returns for each block of searches (``search, match_all, terms``) and each block of
    documents (``found``: at least ``key, number``)."""
    blocks = -(-n_documents // DOCUMENTS_AT_ONCE) or 1
    parts = -(-terms.count() // SEARCHES_AT_ONCE) or 1
    terms = terms.withColumn("part", F.pmod(F.xxhash64("search"), F.lit(parts)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = found.withColumn("number", F.col("number").cast("int")).withColumn(
        "block", F.floor((F.col("number") - 1) / DOCUMENTS_AT_ONCE).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return terms.groupBy("block", "part").cogroup(found.groupBy("block", "part")).applyInArrow(answer, schema)


def hits_by_field(postings: DataFrame, requests: DataFrame, fields: Sequence[str] = INDEX_FIELDS) -> DataFrame:
    """``request_id, field, hits``: of the documents that match a request, how many hold
    one of its terms in each field.

    A task counts the hits of many searches in a block of documents, so only counts are returned."""
    queries = search_queries(requests, fields)
    searches, keys, terms = _numbered_searches(queries, fields)
    numbers = number_documents(postings)
    places = postings.join(keys, ["field", "term"]).select("id", "key").join(numbers, "id").select("key", "number")
    n_fields = len(fields)

    def count(some, documents):
        return field_hits(some, documents, n_fields)

    found = _by_block(terms, places, numbers.count(), count, "search long, field_number long, hits long")
    found = found.groupBy("search", "field_number").agg(F.sum("hits").alias("hits")).join(searches, "search")
    field = F.get(F.array(*map(F.lit, fields)), F.col("field_number").cast("int"))
    return queries.join(found, QUERY).select("request_id", field.alias("field"), "hits")


def _segments(terms: DataFrame, edits: Column, lengths: Column, shifts: Column) -> DataFrame:
    """Pieces of each term by which terms within ``edits`` single-character edits meet.

    A term cut into one piece more than there are edits keeps one piece whole, moved by no
    more places than there are edits. So stored terms give their own pieces, and searched
    ones what stands there in terms of every possible length."""
    cut = terms.select("*", F.explode(edits).alias("most")).select("*", F.explode(lengths).alias("cut_length"))
    cut = cut.select("*", F.explode(F.sequence(F.lit(0), F.col("most"))).alias("nth")).select(
        "*", F.explode(shifts).alias("shift"))

    def border(n: Column) -> Column:
        return F.floor(n * F.col("cut_length") / (F.col("most") + 1)).cast("int")

    size = border(F.col("nth") + 1) - border(F.col("nth"))
    start = border(F.col("nth")) + F.col("shift")
    fits = (start >= 0) & (start + size <= F.length("term"))
    return cut.where(fits).withColumn("piece", F.substring("term", start + 1, size)).drop("shift")


def suggest_terms(postings: DataFrame, requests: DataFrame, fields: Sequence[str] = INDEX_FIELDS) -> DataFrame:
    """For searched terms that the chosen field lacks, the closest term that it has:
    ``field, term, requests, suggestion, edits, documents`` (the last three null if none).

    Terms of 3 to 5 characters may differ in one edit, longer ones in two. Of equally close
    terms the one in most documents wins, then the smaller."""
    asked = (search_queries(requests, fields).where(F.col("scope").isNotNull())
             .select("scope", F.explode("terms").alias("term"))
             .groupBy("scope", "term").agg(F.count(F.lit(1)).alias("requests")))
    documents = F.count_distinct("id").alias("documents")
    known = checkpointed(
        postings.groupBy(F.col("field").alias("scope"), "term").agg(documents)
        .unionByName(postings.groupBy("term").agg(documents).withColumn("scope", F.lit(ALL_FIELDS))))
    missing = checkpointed(asked.join(known, ["scope", "term"], "left_anti"))

    length = F.length("term")
    allowed = F.when(length > 5, 2).when(length > 2, 1)
    near = F.sequence(-F.col("most"), F.col("most"))
    searched = _segments(missing.where(length > 2), F.array(allowed),
                         F.transform(near, lambda d: F.length("term") + d), near)
    stored = _segments(known.where(length > 1), F.array(F.lit(1), F.lit(2)), F.array(length), F.array(F.lit(0)))
    stored = stored.withColumnRenamed("term", "suggestion")
    edits = F.levenshtein("term", "suggestion")
    pairs = searched.join(stored, ["scope", "most", "cut_length", "nth", "piece"]).withColumn("edits", edits)
    closest = F.min(F.struct("edits", (-F.col("documents")).alias("fewer"), "suggestion")).alias("best")
    best = pairs.where(F.col("edits") <= F.col("most")).groupBy("scope", "term").agg(closest)
    return missing.join(best, ["scope", "term"], "left").select(
        F.nullif("scope", F.lit(ALL_FIELDS)).alias("field"), "term", "requests", "best.suggestion", "best.edits",
        (-F.col("best.fewer")).alias("documents"))


def ranked_search(postings: DataFrame, requests: DataFrame, page: int = 10, k1: float = 1.2, b: float = 0.75,
                  fields: Sequence[str] = INDEX_FIELDS) -> DataFrame:
    """BM25-ranked results: ``request_id, rank, id, score`` for the best ``page`` documents.

    Field lengths and document frequencies come from the postings; a document's score
    sums the BM25 weights of the query terms over the searched fields. 'all' requests
    keep only documents holding every term. Each distinct search is ranked once: a task scores a block
    of documents for many searches and returns only the best ones, so matches never become rows."""
    queries = search_queries(requests, fields)
    searches, keys, terms = _numbered_searches(queries, fields)
    numbers = number_documents(postings)
    lengths = written(postings.groupBy("field", "id").agg(F.sum("tf").alias("dl")).join(numbers, "id"))
    field_stats = lengths.groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))
    matched = postings.join(keys, ["field", "term"]).select("field", "id", "key", "tf")
    df_ = matched.groupBy("key").agg(F.count(F.lit(1)).alias("df"))
    found = matched.join(lengths, ["field", "id"]).join(F.broadcast(field_stats), "field").join(F.broadcast(df_), "key")
    idf = F.log(F.lit(1.0) + (F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = idf * F.col("tf") * (k1 + 1) / (F.col("tf") + k1 * (1 - b + b * F.col("dl") / F.col("avgdl")))
    weights = found.select("key", "number", weight.alias("weight"))

    def rank(some, documents):
        return best_documents(some, documents, page)

    scored = _by_block(terms, weights, numbers.count(), rank, "search long, number long, score double")
    order = Window.partitionBy("search").orderBy(F.col("score").desc(), F.col("number"))
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= page)
    best = best.join(numbers, "number").join(searches, "search")
    return queries.join(best, QUERY).select("request_id", F.col("rank").cast("int"), "id", "score")


def documents_to_json(docs: DataFrame) -> DataFrame:
    """``id, json``: each document as one JSON object with keys in index order, entity
    arrays rendered as ``[a,b]`` strings."""
    obj = F.struct(*[field_text(f).alias(f) for f in INDEX_FIELDS])
    return docs.select("id", F.to_json(obj).alias("json"))


def upsert_documents(existing: DataFrame, updates: DataFrame, key: str = "id",
                     fields: Sequence[str] = INDEX_FIELDS) -> DataFrame:
    """Merges updates into stored documents: an updated key takes every field from the
    update, other stored rows stay. ``origin`` is 'new', 'replaced' or 'kept'.

    One full outer join on the key; applying the same updates again gives the same rows."""
    e = existing.select(*[F.col(f).alias(f"e_{f}") for f in fields])
    u = updates.select(*[F.col(f).alias(f"u_{f}") for f in fields])
    joined = e.join(u, F.col(f"e_{key}") == F.col(f"u_{key}"), "full_outer")
    has_update = F.col(f"u_{key}").isNotNull()
    origin = (F.when(has_update & F.col(f"e_{key}").isNotNull(), "replaced")
              .when(has_update, "new").otherwise("kept"))
    return joined.select(*[F.when(has_update, F.col(f"u_{f}")).otherwise(F.col(f"e_{f}")).alias(f) for f in fields],
                         origin.alias("origin"))
