"""Recommender jobs over the five source tables in one folder.

Each public function takes ``(spark, root)`` -- ``root`` holding ``discipline_ranking``,
``major``, ``college_major``, ``all_college_major`` and ``class_major`` as Parquet -- and
returns a lazy DataFrame. ``Recommender`` builds the shared intermediate frames (ratings,
prepared vectors, baskets, rules, neighbour lists) once per job so a composite job reuses them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import measures as M
from tessera.operators import evaluate as E
from tessera.operators import neighbours as N
from tessera.operators import ratings as R
from tessera.operators import recommend as C
from tessera.operators import rules as A
from tessera.operators import similarity as S
from tessera.operators import tile_kernel as T
from tessera.operators.itemsets import frequent_sets
from tessera.sources.tables import Tables

DEFAULT_K = 20


class Recommender:
    """Shared, lazily built frames of one recommender run.

    The rating vectors, baskets and neighbour lists feed several branches of one plan; they
    are small (one row per entity, per offered category, per kept neighbour) and persisted
    (memory, spilling to disk) so every branch reads them once instead of re-deriving them
    from the sources with branch-specific pushed filters."""

    def __init__(self, spark: SparkSession, root: str, *, persist: bool = True, method: str = "tiles"):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.persist = persist
        self.method = method

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.persist(StorageLevel.MEMORY_AND_DISK) if self.persist else df

    @cached_property
    def vectors(self) -> DataFrame:
        t = self.tables
        return self._keep(R.entity_vectors(t.discipline_ranking, t.major, t.college_major))

    @cached_property
    def entity_count(self) -> int:
        return self.vectors.count()

    @cached_property
    def matrix(self) -> DataFrame:
        return R.vectors_to_long(self.vectors)

    @cached_property
    def baskets(self) -> DataFrame:
        return self._keep(A.baskets(self.tables.all_college_major))

    @cached_property
    def catalog(self) -> DataFrame:
        return A.catalog(self.tables.class_major)

    def transactions(self, distinct_baskets: bool = True) -> DataFrame:
        return A.transactions(self.baskets, distinct_baskets)

    def rule_lists(self, distinct_baskets: bool = True) -> DataFrame:
        return A.ranked_consequents(self.transactions(distinct_baskets), self.catalog)

    def prepared(self, measures) -> DataFrame:
        return M.prepare_entities(self.vectors, list(measures))

    def scores(self, measure: str, params: dict | None = None, method: str | None = None) -> DataFrame:
        """``(school_id, other_id, sim)`` for every ordered pair of distinct entities."""
        method = method or self.method
        if method == "tiles" and (params or {}).get("quasi_exponent", 1.0) == 1.0:
            blocks = S.block_count(self.spark, self.entity_count)
            return T.pairs_by_tiles(self.vectors, measure, blocks=blocks, params=params)
        return S.pairwise_similarity(self.vectors, measure, entity_count=self.entity_count, params=params)

    def neighbour_lists(self, measures, k: int, method: str | None = None) -> DataFrame:
        """``(measure, school_id, rank, neighbour_id, sim)`` for several measures.

        ``method="tiles"`` (default) scores each tile with NumPy and forwards only in-tile
        top-k rows; ``method="expressions"`` scores pairs with Spark array expressions and
        cuts with the window alone. Both give the same lists."""
        method = method or self.method
        measures = list(measures)
        if method == "tiles":
            blocks = S.block_count(self.spark, self.entity_count)
            return T.neighbours_by_tiles(self.vectors, measures, k, blocks=blocks)
        if method == "expressions":
            scores = S.scores_all_measures(self.vectors, measures, entity_count=self.entity_count)
            return N.top_k(scores, k, group_cols=("measure", "school_id")).select(
                "measure", "school_id", "rank", "neighbour_id", "sim"
            )
        raise ValueError(f"method must be 'tiles' or 'expressions', not {method!r}")

    def neighbours(self, measure: str = "ier", k: int = DEFAULT_K) -> DataFrame:
        key = (measure, k)
        cache = self.__dict__.setdefault("_nb", {})
        if key not in cache:
            lists = self.neighbour_lists([measure], k).drop("measure")
            cache[key] = self._keep(lists)
        return cache[key]

    def neighbours_of(self, asked: DataFrame, measures=("ier",)) -> DataFrame:
        """Lists of the entities in ``asked (school_id, measure, k)`` only."""
        blocks = S.block_count(self.spark, self.entity_count)
        return T.neighbours_of(self.vectors, asked, measures, blocks=blocks)

    @cached_property
    def requests(self) -> DataFrame:
        return C.requests(self.tables.all_college_major, self.matrix, self.catalog)

    def recommendations_structured(self, measure: str = "ier", k: int = DEFAULT_K, ties: str = "first",
                                   distinct_baskets: bool = True) -> DataFrame:
        order = C.fused_order(self.matrix, self.neighbours(measure, k), self.requests, ties, baskets=self.baskets)
        return C.structured(self.requests, order, self.rule_lists(distinct_baskets))

    def recommendations_for(self, cases: DataFrame, lists: DataFrame) -> DataFrame:
        """``(*cases, class_id, mcode, recommend)``: recommendations from several neighbour lists to a
        school. ``cases`` has a school_id and columns that tell its lists apart; ``lists`` has the same
        columns and ``rank, neighbour_id``. One plan serves all, keyed by the case."""
        key = F.struct(*cases.columns).alias("school_id")
        requests = self.requests.join(cases, "school_id").select(key, "class_id", "mcode")
        own = self.matrix.join(cases, "school_id").select(key, "c_code", "rating")
        order = C.fused_order(self.matrix, lists.select(key, "rank", "neighbour_id"), requests, "first", own, self.baskets)
        found = C.encode(C.structured(requests, order, self.rule_lists(True)))
        return found.select(*(F.col("school_id")[c].alias(c) for c in cases.columns), "class_id", "mcode", "recommend")

    def recommendations(self, **kw) -> DataFrame:
        return C.encode(self.recommendations_structured(**kw))


# ---------------------------------------------------------------- ratings


def college_major_rating(spark: SparkSession, root: str) -> DataFrame:
    """Dense entity x category rating table ``(school_id, c_code, rating)``."""
    return Recommender(spark, root).matrix


def rating_vectors(spark: SparkSession, root: str) -> DataFrame:
    return R.rating_vectors(Recommender(spark, root).vectors)


def rating_maps(spark: SparkSession, root: str) -> DataFrame:
    return R.rating_maps(Recommender(spark, root).vectors)


def entity_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.entity_stats(Recommender(spark, root).vectors)


def category_means(spark: SparkSession, root: str) -> DataFrame:
    return R.category_means(Recommender(spark, root).matrix)


def unscored_grades(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.unscored_grades(t.discipline_ranking, t.major)


def rating_enrichment(spark: SparkSession, root: str) -> DataFrame:
    rec = Recommender(spark, root)
    return R.rating_enrichment(rec.tables.all_college_major.select("school_id", "class_id", "mcode"), rec.matrix)


# ---------------------------------------------------------------- similarity


def similarity(measure: str):
    """Job returning ``(school_id, other_id, sim)`` for every ordered pair under ``measure``."""

    def job(spark: SparkSession, root: str) -> DataFrame:
        return Recommender(spark, root).scores(measure)

    job.__name__ = f"{measure}_similarity"
    job.__doc__ = f"All-pairs {measure} similarity between graded entities."
    return job


pearson_similarity = similarity("pearson")
spearman_similarity = similarity("spearman")
manhattan_similarity = similarity("manhattan")
euclidean_similarity = similarity("euclidean")
cosine_similarity = similarity("cosine")
quasi_similarity = similarity("quasi")
chebyshev_similarity = similarity("chebyshev")
itr_similarity = similarity("itr")
itr_symmetric_similarity = similarity("itr_symmetric")
ac_similarity = similarity("ac")
ier_similarity = similarity("ier")
ipwr_similarity = similarity("ipwr")


# ---------------------------------------------------------------- neighbours


def similar_schools(spark: SparkSession, root: str) -> DataFrame:
    """Twenty most similar entities under IER: ``(school_id, rank, neighbour_id, sim)``."""
    return Recommender(spark, root).neighbours("ier", DEFAULT_K)


def neighbour_ids_wide(spark: SparkSession, root: str) -> DataFrame:
    rec = Recommender(spark, root)
    return N.to_wide(rec.neighbours("ier", DEFAULT_K), rec.vectors, "neighbour_id", DEFAULT_K)


def neighbour_scores_wide(spark: SparkSession, root: str) -> DataFrame:
    rec = Recommender(spark, root)
    return N.to_wide(rec.neighbours("ier", DEFAULT_K), rec.vectors, "sim", DEFAULT_K)


def neighbours_cut_from_wide(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    rec = Recommender(spark, root)
    nb = rec.neighbours("ier", DEFAULT_K)
    ids = N.to_wide(nb, rec.vectors, "neighbour_id", DEFAULT_K)
    sims = N.to_wide(nb, rec.vectors, "sim", DEFAULT_K)
    return N.from_wide(ids, sims, k, DEFAULT_K)


def neighbours_all_measures(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Top-k lists under all eleven measures from one pass of pair folds."""
    return Recommender(spark, root).neighbour_lists(M.MEASURE_NAMES, k)


def named_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """IER neighbour lists with names and home pages from the school sheet."""
    rec = Recommender(spark, root)
    sheet = rec.tables.school_sheet.where(F.col("school_code").isNotNull())
    first = sheet.groupBy("school_code").agg(F.min_by(F.struct("name", "url"), F.col("sheet_order")).alias("_s"))
    own = first.select(F.col("school_code").alias("school_id"), F.col("_s.name").alias("school_name"))
    other = first.select(
        F.col("school_code").alias("neighbour_id"), F.col("_s.name").alias("neighbour_name"), F.col("_s.url").alias("neighbour_url")
    )
    nb = rec.neighbours("ier", DEFAULT_K)
    return nb.join(own, "school_id", "left").join(other, "neighbour_id", "left").select(
        "school_id", "rank", "school_name", "neighbour_id", "neighbour_name", "neighbour_url", "sim"
    )


def neighbour_stability(spark: SparkSession, root: str) -> DataFrame:
    """How much of each school's neighbour list survives from the previous evaluation round."""
    later, earlier = Recommender(spark, root), Recommender(spark, root)
    earlier.tables.put("discipline_ranking", earlier.tables.previous_ranking)
    both = later.vectors.join(earlier.vectors, "school_id", "left_semi")
    return N.overlap(earlier.neighbours("ier", DEFAULT_K), later.neighbours("ier", DEFAULT_K), both)


# ---------------------------------------------------------------- rules


def mcode_sets(spark: SparkSession, root: str) -> DataFrame:
    return Recommender(spark, root).baskets.select("school_id", "class_id", "mcode_set")


def major_rules(spark: SparkSession, root: str) -> DataFrame:
    rec = Recommender(spark, root)
    return A.major_rules(rec.transactions(True), rec.catalog)


def major_rules_every_basket(spark: SparkSession, root: str) -> DataFrame:
    rec = Recommender(spark, root)
    return A.major_rules(rec.transactions(False), rec.catalog)


def item_support(spark: SparkSession, root: str) -> DataFrame:
    rec = Recommender(spark, root)
    return A.item_support(rec.transactions(True), rec.catalog)


def pair_support(spark: SparkSession, root: str) -> DataFrame:
    rec = Recommender(spark, root)
    return A.pair_support(rec.transactions(True), rec.catalog)


def rule_confidence(spark: SparkSession, root: str) -> DataFrame:
    rec = Recommender(spark, root)
    return A.rule_confidence(rec.transactions(True), rec.catalog).drop("pairs")


def frequent_major_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sets of majors that at least a tenth of a discipline's schools offer together."""
    rec = Recommender(spark, root)
    return frequent_sets(A.catalog_baskets(rec.tables.all_college_major, rec.catalog), percent=10)


def rule_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Majors that the rules link to those a school offers, graded or not."""
    rec = Recommender(spark, root)
    offered = A.catalog_baskets(rec.tables.all_college_major, rec.catalog)
    return A.suggestions(offered, A.rule_confidence(rec.transactions(True), rec.catalog))


# ---------------------------------------------------------------- recommendations


def school_major_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return Recommender(spark, root).recommendations()


def recommendations_structured(spark: SparkSession, root: str) -> DataFrame:
    return Recommender(spark, root).recommendations_structured()


def recommendations_average_ties(spark: SparkSession, root: str) -> DataFrame:
    return Recommender(spark, root).recommendations(ties="average")


def recommendations_pearson_k10(spark: SparkSession, root: str) -> DataFrame:
    return Recommender(spark, root).recommendations(measure="pearson", k=10)


def recommendations_every_basket(spark: SparkSession, root: str) -> DataFrame:
    return Recommender(spark, root).recommendations(distinct_baskets=False)


def recommendations_all_measures(spark: SparkSession, root: str) -> DataFrame:
    """The recommendations under each measure, from one pass of scoring."""
    rec = Recommender(spark, root)
    every = F.explode(F.array(*map(F.lit, M.MEASURE_NAMES))).alias("measure")
    cases = rec.vectors.select(every, "school_id")
    return rec.recommendations_for(cases, rec.neighbour_lists(M.MEASURE_NAMES, DEFAULT_K))


def new_major_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Catalog majors that a school lacks and similar schools offer, strongest first."""
    rec = Recommender(spark, root)
    return C.new_items(rec.neighbours("ier", DEFAULT_K), rec.tables.all_college_major, rec.catalog)


def held_out_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """How well suggestions from similar schools recover majors that were hidden, by number of neighbours."""
    rec = Recommender(spark, root)
    offered = rec.tables.all_college_major.select("school_id", "class_id", "mcode").distinct()
    offered = offered.join(rec.catalog, ["class_id", "mcode"], "left_semi").join(rec.vectors, "school_id", "left_semi")
    return E.hidden_item_ranks(rec.neighbours("ier", max(E.EVAL_KS)), rec._keep(offered))


def fused_neighbour_order(spark: SparkSession, root: str) -> DataFrame:
    rec = Recommender(spark, root)
    return C.fused_order(rec.matrix, rec.neighbours("ier", DEFAULT_K), rec.requests, "first")


def unservable_requests(spark: SparkSession, root: str) -> DataFrame:
    rec = Recommender(spark, root)
    return C.unservable_requests(rec.tables.all_college_major, rec.matrix, rec.catalog)


def school_recommendations_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations of the schools named in console lookups (first sheet row per name)."""
    rec = Recommender(spark, root)
    t = rec.tables
    first = t.school_sheet.groupBy("name").agg(F.min_by(F.col("school_code"), F.col("sheet_order")).alias("school_id"))
    asked = t.profile_queries.where(F.col("name").isNotNull()).select("query_id", "name")
    ids = asked.join(first, "name", "inner").where(F.col("school_id").isNotNull()).select("query_id", "school_id")
    # Only the schools asked for are compared with others and get recommendations.
    schools = ids.select("school_id").distinct()
    lists = rec.neighbours_of(schools.select("school_id", F.lit("ier").alias("measure"), F.lit(DEFAULT_K).alias("k"))).drop("measure")
    requests = rec.requests.join(schools, "school_id", "left_semi")
    order = C.fused_order(rec.matrix, lists, requests, "first", baskets=rec.baskets)
    found = C.encode(C.structured(requests, order, rec.rule_lists(True)))
    return ids.join(found, "school_id", "inner").select("query_id", "school_id", "class_id", "mcode", "recommend")


# ---------------------------------------------------------------- on-demand neighbours


def _request_validity(rec: Recommender) -> DataFrame:
    req = rec.tables.similarity_requests
    graded = rec.vectors.select(F.col("school_id").alias("_sid"), F.lit(True).alias("_graded"))
    r = req.join(graded, req.school_id == graded._sid, "left")
    reason = (
        F.when(F.col("measure").isNull() | ~F.col("measure").isin(list(M.MEASURE_NAMES)), F.lit("measure"))
        .when(F.col("k").isNull() | (F.col("k") < 1), F.lit("k"))
        .when(F.col("_graded").isNull(), F.lit("school"))
    )
    return r.select("request_id", "school_id", "measure", "k", reason.alias("reason"))


def rejected_similarity_requests(spark: SparkSession, root: str) -> DataFrame:
    rec = Recommender(spark, root)
    return _request_validity(rec).where(F.col("reason").isNotNull()).select("request_id", "reason")


def requested_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Answer valid requests: each requesting entity is scored against every graded entity under
    the measure it asks for alone, and gets as many neighbours as it wants."""
    rec = Recommender(spark, root)
    valid = _request_validity(rec).where(F.col("reason").isNull()).select("request_id", "school_id", "measure", "k")
    lists = rec.neighbours_of(valid, M.MEASURE_NAMES)
    return valid.join(lists, ["school_id", "measure"], "inner").where(F.col("rank") <= F.col("k")).select(
        "request_id", "rank", "school_id", "neighbour_id", "sim"
    )


def requested_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations for every valid request, from the neighbours that it asks for. Equal requests
    are worked out once."""
    rec = Recommender(spark, root)
    valid = _request_validity(rec).where(F.col("reason").isNull()).select("request_id", "school_id", "measure", "k")
    cases = valid.select("school_id", "measure", "k").distinct()
    lists = cases.join(rec.neighbours_of(cases, M.MEASURE_NAMES), ["school_id", "measure"]).where(F.col("rank") <= F.col("k"))
    found = rec.recommendations_for(cases, lists)
    return valid.join(found, ["school_id", "measure", "k"]).select("request_id", "school_id", "class_id", "mcode", "recommend")


def approx_top_k_neighbours(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """Approximate IER top-k from candidate pairs; see ``tessera.operators.candidates``."""
    from tessera.operators.candidates import approx_top_k

    rec = Recommender(spark, root)
    return approx_top_k(rec.vectors, k, entity_count=rec.entity_count)


# ---------------------------------------------------------------- evaluation


def predict_ratings(spark: SparkSession, root: str) -> DataFrame:
    rec = Recommender(spark, root)
    prepared = M.with_moments(rec.vectors)
    return E.predictions_long(prepared, rec.neighbours("ier", DEFAULT_K), DEFAULT_K)


def entity_prediction_errors(spark: SparkSession, root: str) -> DataFrame:
    rec = Recommender(spark, root)
    prepared = M.with_moments(rec.vectors)
    per = E.grid_entity_metrics(prepared, rec.neighbours("ier", DEFAULT_K), ks=(DEFAULT_K,), measure_col=None)
    return per.select("school_id", *E.METRICS)


def evaluation_summary(spark: SparkSession, root: str) -> DataFrame:
    rec = Recommender(spark, root)
    prepared = M.with_moments(rec.vectors)
    per = E.grid_entity_metrics(prepared, rec.neighbours("ier", DEFAULT_K), ks=(DEFAULT_K,), measure_col=None)
    avg = E.macro_average(per, ["k"])
    return avg.select(F.lit("ier").alias("method"), F.col("k").cast("int").alias("neighbour_num"), *E.METRICS)


def measure_evaluation(spark: SparkSession, root: str, ks=E.EVAL_KS) -> DataFrame:
    """The 11 x 9 grid of macro-averaged metrics (null where undefined)."""
    rec = Recommender(spark, root)
    measures = list(E.METHOD_LABELS)
    prepared = M.prepare_entities(rec.vectors, measures)
    nb = rec.neighbour_lists(measures, max(ks))
    per = E.grid_entity_metrics(prepared, nb, ks=ks, measure_col="measure", measures=measures)
    avg = E.macro_average(per, ["measure", "k"])
    label = F.create_map(*[x for m, lab in E.METHOD_LABELS.items() for x in (F.lit(m), F.lit(lab))])
    return avg.select(label[F.col("measure")].alias("method"), F.col("k").cast("int").alias("neighbour_num"), *E.METRICS)


def best_k_per_measure(spark: SparkSession, root: str) -> DataFrame:
    return E.best_k(measure_evaluation(spark, root))


def held_out_evaluation(spark: SparkSession, root: str, folds: int = 5, ks=E.EVAL_KS) -> DataFrame:
    """The evaluation grid on grades that the ratings have not seen: each grade belongs to one fold,
    and is predicted from ratings and neighbour lists made without that fold's grades."""
    t, measures, errors = Tables(spark, root), list(E.METHOD_LABELS), None
    fold = lambda school, category: F.pmod(school + category, F.lit(folds))
    categories = t.major.select(F.col("id").alias("xid"), F.col("mid").alias("_category"))
    graded = t.discipline_ranking.join(categories, "xid", "left").persist()
    best = R.cell_grades(t.discipline_ranking, t.major).where("_cat is not null and _g > 0")
    for f in range(folds):
        rec = Recommender(spark, root)
        seen = F.when(F.coalesce(fold(F.col("scode"), F.col("_category")) == f, F.lit(False)), None).otherwise(F.col("result"))
        rec.tables.put("discipline_ranking", graded.select("scode", "xid", seen.alias("result")))
        codes = rec.vectors.select("school_id", F.posexplode("c_codes").alias("place", "_cat"))
        cells = best.where(fold(F.col("_e"), F.col("_cat")) == f).withColumnRenamed("_e", "school_id").join(
            codes, ["school_id", "_cat"]
        ).select("school_id", "place", F.col("_g").alias("grade"))
        # Only the schools with a grade to predict need neighbours.
        lists = T.neighbours_by_tiles(rec.vectors, measures, max(ks), blocks=S.block_count(spark, rec.entity_count), only=cells)
        found = E.held_out_errors(cells, M.with_moments(rec.vectors), lists, ks, measures=measures)
        errors = found if errors is None else errors.unionByName(found)
    label = F.create_map(*[x for m, lab in E.METHOD_LABELS.items() for x in (F.lit(m), F.lit(lab))])
    found = errors.groupBy("measure", "k").agg(
        F.count("*").alias("cells"), F.count_if(F.col("error").isNull()).alias("unpredicted"),
        F.avg(F.abs("error")).alias("mae"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
    )
    # Every method and size has a row, even where no grade scores.
    grid = spark.createDataFrame([(m, k) for m in measures for k in ks], "measure string, k int")
    return grid.join(found, ["measure", "k"], "left").fillna(0, ["cells", "unpredicted"]).select(label[F.col("measure")].alias("method"), F.col("k").cast("int").alias("neighbour_num"), "cells", "unpredicted", "mae", "rmse")
