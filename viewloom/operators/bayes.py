"""Per-user categorical Naive Bayes watch model.

Every user has an own model over four video features (country, duration
bucket, category, resolution).  Training pairs are the user's watched pairs
(label 1) and the user's unwatched training-period videos (label 0).

The negatives are never listed: for a user u, the label-0 count of value x is
the number of training videos with x minus u's kept training pairs with x.
Likelihoods therefore live on the *feature grid* (user x catalog value), which
grows linearly with users.  Scores depend on a test video only through its
four feature values, its *profile*, so test pairs are scored per
(user, profile) and every evaluation count weights a profile by its number of
test videos and by the user's watched test videos in it.  Nothing of size
users x videos is built, and evaluations add predictions up where they are made,
so no rows of size users x profiles either.  There a user stays one row, with
arrays that have an item per catalog value.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewloom.functions.random import keep_with_probability
from viewloom.operators.history import broadcast_catalog, history_tasks
from viewloom.operators.prediction_counts import CODES, KEPT, TEST, TRAIN, prediction_counter, value_counter
from viewloom.schemas import MODEL_FEATURES, TRAIN_CUTOFF_EPOCH

PROFILE = MODEL_FEATURES


def temporal_split(videos: DataFrame, cutoff: int = TRAIN_CUTOFF_EPOCH) -> DataFrame:
    """Per clean video: posting epoch second and 'train' (<= cutoff), 'test' (later) or null."""
    return videos.select("video_id", F.unix_seconds("posted_on").alias("epoch"),
                         _split(cutoff).alias("split"))


def _split(cutoff: int) -> Column:
    epoch = F.unix_seconds("posted_on")
    return F.when(epoch <= cutoff, F.lit("train")).when(epoch > cutoff, F.lit("test"))


def split_videos(videos: DataFrame, cutoff: int = TRAIN_CUTOFF_EPOCH) -> DataFrame:
    """Clean videos with their split and the four model features."""
    return videos.select("video_id", _split(cutoff).alias("split"), *MODEL_FEATURES)


def _unpivot_features(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.unpivot(keep, list(MODEL_FEATURES), "feature", "value")


def kept_pairs(history: DataFrame, keep_fraction: float = 1.0, seed: int = 42) -> DataFrame:
    """Distinct watched (user, video) pairs, each kept with probability ``keep_fraction``."""
    pairs = history.select(F.col("wh_user_id").alias("user_id"),
                           F.col("wh_video_id").alias("video_id")).distinct()
    return pairs.where(keep_with_probability(keep_fraction, seed, "keep", F.col("user_id"),
                                             F.col("video_id")))


def feature_values(videos: DataFrame) -> DataFrame:
    """Distinct non-null (feature, value) of all clean videos: a small, domain-sized table."""
    return (_unpivot_features(videos.select(*MODEL_FEATURES), [])
            .where(F.col("value").isNotNull()).distinct())


def feature_grid(users: DataFrame, values: DataFrame) -> DataFrame:
    """Every clean user with every catalog value of every feature."""
    per_feature = users.select("user_id").distinct() \
        .withColumn("feature", F.explode(F.array(*[F.lit(f) for f in MODEL_FEATURES])))
    return per_feature.join(F.broadcast(values), "feature").select("user_id", "feature", "value")


def _numbered_values(videos: DataFrame) -> DataFrame:
    """``feature_values`` with each value's ``place`` in arrays that hold something for every value."""
    return feature_values(videos).withColumn("place", F.row_number().over(Window.orderBy("feature", "value")) - 1)


def _numbered(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("profile_id", F.row_number().over(Window.orderBy(*PROFILE)))


def _catalog_profiles(videos: DataFrame) -> DataFrame:
    """The distinct feature profiles of all clean videos, numbered by ``profile_id``."""
    return _numbered(videos.select(*PROFILE).distinct())


def _places(profiles: DataFrame, videos: DataFrame) -> tuple[np.ndarray, int]:
    """A column per numbered profile with the places of its values, and the number of values.

    Both tables are as small as what a join would broadcast.  A missing value has the
    place after the last, where nothing counts.
    """
    place = {(r["feature"], r["value"]): r["place"] for r in _numbered_values(videos).collect()}
    places = [[place.get((f, r[f]), len(place)) for f in PROFILE] for r in profiles.orderBy("profile_id").collect()]
    return np.array(places, dtype=np.int64).reshape(-1, len(PROFILE)).T, len(place)


def _places_among(profiles: DataFrame, kinds: DataFrame) -> np.ndarray:
    """For each of ``kinds`` its place among the numbered ``profiles``, -1 if it is none of them."""
    place = {tuple(r[f] for f in PROFILE): r["profile_id"] - 1 for r in profiles.collect()}
    return np.array([place.get(tuple(r[f] for f in PROFILE), -1) for r in kinds.orderBy("profile_id").collect()], dtype=np.int64)


def user_counts(history: DataFrame, users: DataFrame, videos: DataFrame, keep_fraction: float = 1.0,
                seed: int = 42, leak_free: bool = False, cutoff: int = TRAIN_CUTOFF_EPOCH) -> DataFrame:
    """All that the model needs of a clean user's history as one row, with arrays that have an item per catalog value.

    ``pos_cnt`` counts the user's kept pairs with a clean video (any split, or only
    training videos when ``leak_free``), ``kept_train_cnt`` those of them in the training
    period.  ``on_grid`` adds what is the same for all users.  ``views`` are the history rows
    that ``priors`` counts, and ``seen_test`` has the catalog profile of each watched test
    video.  The history moves once, to the task that holds the user, where a watched
    video is one number.
    """
    kinds = _catalog_profiles(videos)
    coded = _coded_videos(videos, kinds, cutoff)
    kept = keep_with_probability(keep_fraction, seed, "keep", F.col("user_id"), F.col("video_id"))
    in_prior = F.col("first") & F.col("is_train") if leak_free else F.coalesce("first", F.lit(True))
    trained_on = kept & F.col("is_train") if leak_free else kept
    watched = history.select(F.col("wh_user_id").alias("user_id"), F.col("wh_video_id").alias("video_id")) \
        .repartition(history_tasks(history), "user_id").groupBy("user_id", "video_id").agg(F.count("*").alias("n")) \
        .join(coded, "video_id", "left").groupBy("user_id").agg(
            F.sum(F.when(in_prior, F.col("n"))).alias("views"),
            F.collect_list(F.col("code") + KEPT * trained_on.cast("int")).alias("codes"))
    return users.select("user_id").distinct().join(watched, "user_id", "left").mapInArrow(
        value_counter(*_places(kinds, videos)),
        f"user_id {users.schema['user_id'].dataType.simpleString()}, views bigint, pos_total bigint, "
        "kept_train_total bigint, pos_cnt array<int>, kept_train_cnt array<int>, seen_test array<int>")


def _coded_videos(videos: DataFrame, kinds: DataFrame, cutoff: int) -> DataFrame:
    """Each clean video's profile and split as one number; ``first`` marks one row of every video_id."""
    split = F.when(F.col("split") == "train", TRAIN).when(F.col("split") == "test", TEST).otherwise(0)
    coded = _with_profile_id(split_videos(videos, cutoff), kinds).select(
        "video_id", (split == TRAIN).alias("is_train"), (CODES * (F.col("profile_id") - 1) + split).alias("code"))
    one_each = Window.partitionBy("video_id").orderBy(F.desc("is_train"))
    return broadcast_catalog(coded.withColumn("first", F.row_number().over(one_each) == 1), videos)


def _catalog_values(videos: DataFrame, cutoff: int) -> tuple[DataFrame, int]:
    """The catalog's values with their number per feature and of training videos, and all training videos' number."""
    train = split_videos(videos, cutoff).where(F.col("split") == "train")
    train_values = (_unpivot_features(train.select(*MODEL_FEATURES), [])
                    .groupBy("feature", "value").agg(F.count("*").alias("train_cnt")))
    values = _numbered_values(videos)
    domain = values.groupBy("feature").agg(F.count("*").alias("n_values"))
    return (values.join(domain, "feature").join(train_values, ["feature", "value"], "left")
            .withColumn("train_cnt", F.coalesce("train_cnt", F.lit(0)))), train.count()


def _class_counts(place: Column, train_cnt: Column, n_train: int) -> dict[str, Column]:
    """Label-1 and label-0 counts of the value at ``place`` and the class totals, from a row of ``user_counts``."""
    return {"pos_cnt": F.get("pos_cnt", place).cast("bigint"), "pos_total": F.col("pos_total"),
            "neg_cnt": train_cnt - F.get("kept_train_cnt", place), "neg_total": F.lit(n_train) - F.col("kept_train_total")}


def on_grid(per_user: DataFrame, videos: DataFrame, cutoff: int = TRAIN_CUTOFF_EPOCH) -> DataFrame:
    """The rows of ``training_counts`` from those of ``user_counts``; the grid is made in place and never shuffled."""
    values, n_train = _catalog_values(videos, cutoff)
    counts = _class_counts(F.col("place"), F.col("train_cnt"), n_train)
    return per_user.crossJoin(F.broadcast(values)).select(
        "user_id", "feature", "value", "n_values", *[c.alias(name) for name, c in counts.items()])


def user_likelihoods(per_user: DataFrame, videos: DataFrame, lam: float = 1.0, laplace: bool = False,
                     cutoff: int = TRAIN_CUTOFF_EPOCH) -> DataFrame:
    """Per row of ``user_counts`` the arrays ``p_watch`` and ``p_not``: every value's log likelihoods, missing ones 0."""
    values, n_train = _catalog_values(videos, cutoff)
    catalog = values.agg(F.sort_array(F.collect_list(F.struct("place", "train_cnt", "n_values"))).alias("catalog"))

    def of_class(name: str) -> Column:
        def log_p(value: Column) -> Column:
            counts = _class_counts(value["place"], value["train_cnt"], n_train)
            n_values = value["n_values"] if laplace else None
            return F.coalesce(_log_p(counts[f"{name}_cnt"], counts[f"{name}_total"], lam, n_values), F.lit(0.0))
        return F.transform("catalog", log_p)
    return per_user.crossJoin(F.broadcast(catalog)).select(
        "user_id", "views", "seen_test", of_class("pos").alias("p_watch"), of_class("neg").alias("p_not"))


def training_counts(history: DataFrame, users: DataFrame, videos: DataFrame,
                    keep_fraction: float = 1.0, seed: int = 42, leak_free: bool = False,
                    cutoff: int = TRAIN_CUTOFF_EPOCH) -> DataFrame:
    """Per grid row: label-1 and label-0 counts of the value and the user's class totals.

    Label 1 counts the user's kept pairs with a clean video (any split, or only
    training videos when ``leak_free``).  Label 0 counts are training-video
    counts minus the user's kept training pairs.
    """
    return on_grid(user_counts(history, users, videos, keep_fraction, seed, leak_free, cutoff), videos, cutoff)


def with_log_likelihoods(counts: DataFrame, lam: float = 1.0, laplace: bool = False) -> DataFrame:
    """Add ``log_p1`` and ``log_p0``: ln((count + lambda) / total), null without a total.

    With ``laplace`` the denominator is total + lambda x (number of values of
    the feature), so each class's probabilities over a feature sum to one.
    A zero numerator gives null (a missing likelihood).
    """
    n_values = F.col("n_values") if laplace else None
    return (counts.withColumn("log_p1", _log_p(F.col("pos_cnt"), F.col("pos_total"), lam, n_values))
            .withColumn("log_p0", _log_p(F.col("neg_cnt"), F.col("neg_total"), lam, n_values)))


def _log_p(cnt: Column, total: Column, lam: float, n_values: Column | None) -> Column:
    lam_c = F.lit(float(lam))
    num, extra = cnt + lam_c, F.lit(0.0) if n_values is None else lam_c * n_values
    return F.when(total > 0, F.when(num > 0, F.ln(num / (total + extra))))


def likelihood_rows(wide: DataFrame) -> DataFrame:
    """Long form: one row per (user, label, feature, value) whose class total is positive."""
    def of_label(label: int, log_p: str, total: str) -> Column:
        return F.struct(F.lit(label).alias("label"), F.col(log_p).alias("log_p"), F.col(total).alias("total"))
    both = F.array(of_label(1, "log_p1", "pos_total"), of_label(0, "log_p0", "neg_total"))
    return (wide.select("user_id", "feature", "value", F.explode(both).alias("of")).where("of.total > 0")
            .select("user_id", "of.label", "feature", "value", "of.log_p"))


def priors(history: DataFrame, videos: DataFrame, leak_free: bool = False,
           cutoff: int = TRAIN_CUTOFF_EPOCH) -> DataFrame:
    """Per history user: row count, its share of the catalog and the logs of share and complement.

    With ``leak_free`` only rows of training videos count and the catalog is the
    training videos.
    """
    rows = history
    if leak_free:
        train = split_videos(videos, cutoff).where(F.col("split") == "train")
        rows = history.join(train.select(F.col("video_id").alias("wh_video_id")), "wh_video_id",
                            "left_semi")
    counted = rows.groupBy(F.col("wh_user_id").alias("user_id")).agg(F.count("*").alias("count"))
    return _with_prior(counted, videos, leak_free, cutoff)


def _with_prior(counted: DataFrame, videos: DataFrame, leak_free: bool, cutoff: int) -> DataFrame:
    """Add to rows with a ``count`` of views its share of the catalog and the logs of share and complement."""
    catalog = split_videos(videos, cutoff).where(F.col("split") == "train") if leak_free else videos
    percent = F.try_divide(F.col("count"), F.lit(catalog.count()).cast("double"))
    return (counted.withColumn("percent", percent)
            .withColumn("frac_watched", F.ln(F.col("percent")))
            .withColumn("frac_not", F.when(F.col("percent") < 1, F.ln(F.lit(1.0) - F.col("percent")))))


def test_profiles(videos: DataFrame, cutoff: int = TRAIN_CUTOFF_EPOCH) -> DataFrame:
    """Distinct feature profiles of test videos with their number of videos, numbered by ``profile_id``."""
    test = split_videos(videos, cutoff).where(F.col("split") == "test")
    return _numbered(test.groupBy(*PROFILE).agg(F.count("*").alias("n_videos")))


def profile_scores(wide: DataFrame, profiles: DataFrame, per_user: DataFrame | None = None) -> DataFrame:
    """Per (user, test profile): summed label-1 and label-0 log likelihoods (missing adds 0).

    One aggregation per user gathers the user's likelihoods (one per catalog
    feature value, a domain-sized set): the first feature's entries as a list,
    each other feature's as a small map keyed by value.  ``per_user`` adds more
    columns by user_id at that point, while a user is one row.  The list is then
    exploded and joined to the profiles on the first feature (null-safe, with an
    extra empty entry for profiles whose value is null), and the other features
    are map lookups.  Aggregate the result in the same pass: it has a row for
    every user and profile, which should be neither shuffled nor stored.
    """
    anchor, others = PROFILE[0], PROFILE[1:]
    like = F.struct(F.col("log_p1").alias("w"), F.col("log_p0").alias("n"))
    is_f = {f: F.col("feature") == F.lit(f) for f in PROFILE}
    users = wide.groupBy("user_id").agg(
        F.collect_list(F.when(is_f[anchor], F.struct(F.col("value").alias("v"), like.alias("e"))))
        .alias("anchors"),
        *[F.map_from_entries(F.collect_list(F.when(is_f[f], F.struct(F.col("value"), like))))
          .alias(f"m_{f}") for f in others])
    more = []
    if per_user is not None:
        users, more = users.join(per_user, "user_id"), [c for c in per_user.columns if c != "user_id"]
    no_value = F.struct(F.lit(None).cast("string").alias("v"),
                        F.struct(F.lit(None).cast("double").alias("w"),
                                 F.lit(None).cast("double").alias("n")).alias("e"))
    kept = ["user_id", *more, *[f"m_{f}" for f in others]]
    rows = (users.select(*kept, F.explode(F.concat(F.col("anchors"), F.array(no_value))).alias("a"))
            .select(*kept, F.col("a.v").alias("anchor_value"),
                    F.col("a.e.w").alias("w0"), F.col("a.e.n").alias("n0")))
    # The anchor has few values; dealt by it, the users would meet in as many tasks.
    rows = rows.join(F.broadcast(profiles), F.col("anchor_value").eqNullSafe(profiles[anchor]))

    def total(part: str, base: str) -> Column:
        out = F.coalesce(F.col(base), F.lit(0.0))
        for f in others:
            hit = F.try_element_at(F.col(f"m_{f}"), F.col(f)).getField(part)
            out = out + F.coalesce(hit, F.lit(0.0))
        return out
    return rows.select("user_id", *more, *profiles.columns, total("w", "w0").alias("p_watch"),
                       total("n", "n0").alias("p_not"))


def numbered_test_videos(videos: DataFrame, profiles: DataFrame, cutoff: int = TRAIN_CUTOFF_EPOCH) -> DataFrame:
    """Each test video with the id of its profile in ``test_profiles``."""
    test = split_videos(videos, cutoff).where(F.col("split") == "test")
    return _with_profile_id(test, profiles).select("video_id", "profile_id")


def _with_profile_id(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    ids = profiles.select("profile_id", *[F.col(f).alias(f"of_{f}") for f in PROFILE])
    return rows.join(F.broadcast(ids), [F.col(f).eqNullSafe(F.col(f"of_{f}")) for f in PROFILE])


def watched_profiles(history: DataFrame, videos: DataFrame, profiles: DataFrame,
                     cutoff: int = TRAIN_CUTOFF_EPOCH) -> DataFrame:
    """Per user, a map from the ids of test profiles to how many of their test videos the user watched."""
    numbered = numbered_test_videos(videos, profiles, cutoff)
    return (kept_pairs(history).join(numbered, "video_id").select("user_id", "profile_id")
            .repartition(history_tasks(history), "user_id").groupBy("user_id", "profile_id").agg(F.count("*").alias("n"))
            .groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("profile_id", "n")))
                                    .alias("watched_in")))


def scored_profiles(history: DataFrame, users: DataFrame, videos: DataFrame, lam: float = 1.0,
                    keep_fraction: float = 1.0, seed: int = 42, leak_free: bool = False,
                    laplace: bool = False, counts: DataFrame | None = None,
                    cutoff: int = TRAIN_CUTOFF_EPOCH) -> DataFrame:
    """Scores of every (clean user with a prior, test profile), with the prior and label counts.

    Each row stands for ``n_videos`` test pairs, ``watched`` of them labelled 1.
    Priors and labels are joined while a user is one row; see ``profile_scores``.
    """
    if counts is None:
        counts = training_counts(history, users, videos, keep_fraction, seed, leak_free, cutoff)
    profiles = test_profiles(videos, cutoff)
    per_user = priors(history, videos, leak_free, cutoff).join(
        watched_profiles(history, videos, profiles, cutoff), "user_id", "left")
    scores = profile_scores(with_log_likelihoods(counts, lam, laplace), profiles, per_user)
    watched = F.try_element_at("watched_in", F.col("profile_id"))
    return scores.select("user_id", *PROFILE, "profile_id", "n_videos", F.coalesce(watched, F.lit(0)).alias("watched"),
                         "p_watch", "p_not", "count", "percent", "frac_watched", "frac_not")


def predicted_profiles(history: DataFrame, users: DataFrame, videos: DataFrame, lam: float = 1.0,
                       keep_fraction: float = 1.0, seed: int = 42, leak_free: bool = False,
                       laplace: bool = False, per_user: DataFrame | None = None, thresholds: Sequence[float] = (0.0,),
                       cutoff: int = TRAIN_CUTOFF_EPOCH) -> DataFrame:
    """The predictions of ``predict`` over ``scored_profiles``, added up over users.

    A row tells for a threshold, test profile and prediction how many ``users`` have it
    and how many of the profile's videos they ``watched``; ``profile_summary`` adds the
    rows of all tasks up.  A user is one row from the counts (``per_user``, the result of
    ``user_counts``) to the likelihoods of all catalog values, and each task scores its
    users against all profiles as arrays.
    """
    if per_user is None:
        per_user = user_counts(history, users, videos, keep_fraction, seed, leak_free, cutoff)
    profiles = test_profiles(videos, cutoff)
    viewers = per_user.where("views > 0")
    scored = _with_prior(user_likelihoods(viewers, videos, lam, laplace, cutoff).withColumnRenamed("views", "count"),
                         videos, leak_free, cutoff).select("p_watch", "p_not", "frac_watched", "frac_not", "seen_test")
    places, n_values = _places(profiles, videos)
    counted = scored.mapInArrow(
        prediction_counter(places, n_values, [float(t) for t in thresholds], _places_among(profiles, _catalog_profiles(videos))),
        "threshold double, profile_id int, pred int, users bigint, watched bigint")
    return counted.join(F.broadcast(profiles), "profile_id")


def recommend(scored: DataFrame, history: DataFrame, videos: DataFrame, n: int = 10,
              cutoff: int = TRAIN_CUTOFF_EPOCH) -> DataFrame:
    """Each scored user's ``n`` best test videos that they have not watched, ranked from 1.

    ``scored`` is the result of ``scored_profiles``.  The score is p_watch - p_not to
    six decimals, ties by video_id.  All videos of a profile score alike and every
    profile with an unwatched video offers at least one, so the best ``n`` profiles
    (with ties) suffice; of each only the first n + watched videos by id can matter.
    Those are met by blocks of ``n`` ids, so no row meets a whole profile.
    """
    profiles = test_profiles(videos, cutoff)
    if "profile_id" not in scored.columns:
        scored = _with_profile_id(scored, profiles)
    score = F.round(F.col("p_watch") - F.col("p_not"), 6)
    best_first = Window.partitionBy("user_id").orderBy(F.desc("score"))
    # Every user and profile is sorted once, so those rows carry the profile's id and not its values.
    best = (scored.where("watched < n_videos").select("user_id", "profile_id", "watched", score.alias("score"))
            .withColumn("place", F.rank().over(best_first)).where(F.col("place") <= F.lit(n))
            .select("user_id", "score", "profile_id",
                    F.explode(F.sequence(F.lit(0), F.floor(F.col("watched") / n) + 1)).alias("block")))
    by_id = Window.partitionBy("profile_id").orderBy("video_id")
    test = (numbered_test_videos(videos, profiles, cutoff)
            .select("profile_id", "video_id", F.floor((F.row_number().over(by_id) - 1) / n).alias("block")))
    seen = history.select(F.col("wh_user_id").alias("user_id"), F.col("wh_video_id").alias("video_id")).distinct()
    in_order = Window.partitionBy("user_id").orderBy(F.desc("score"), "video_id")
    return (best.join(test, ["profile_id", "block"]).join(seen, ["user_id", "video_id"], "left_anti")
            .withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= F.lit(n))
            .join(videos.select("video_id", "title"), "video_id")
            .select("user_id", "rank", "video_id", "title", "score"))


def profile_summary(predicted: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per test profile: confusion counts over all users, and the users predicted to watch it.

    Each row of ``predicted`` stands for one user, or for as many as its column ``users``
    tells.  Every evaluation follows from this small table.
    """
    users = F.col("users") if "users" in predicted.columns else F.lit(1)
    viewers = F.coalesce(F.sum(F.when(F.col("pred") == 1, users)), F.lit(0)).cast("bigint")
    return predicted.groupBy(*(by or []), *PROFILE).agg(*_confusion_aggs(users), viewers.alias("viewers"))


def predict(scored: DataFrame, threshold: float | Column = 0.0) -> DataFrame:
    """Add pw, pn and pred: 1 when pw + threshold > pn, 0 otherwise (ties 0), null without scores."""
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pw = F.col("p_watch") + F.col("frac_watched")
    pn = F.col("p_not") + F.col("frac_not")
    pred = F.when(pw.isNull() | pn.isNull(), F.lit(None).cast("int")) \
        .when(pw + thr > pn, F.lit(1)).otherwise(F.lit(0))
    return scored.withColumn("pw", pw).withColumn("pn", pn).withColumn("pred", pred)


CONFUSION = ("tp", "fp", "fn", "tn", "n_unscored")


def _confusion_aggs(users: Column) -> list[Column]:
    p, w, n = F.col("pred"), F.col("watched"), F.col("n_videos") * users

    def s(expr: Column, name: str) -> Column:
        return F.coalesce(F.sum(expr), F.lit(0)).cast("bigint").alias(name)
    return [s(F.when(p == 1, w), "tp"), s(F.when(p == 1, n - w), "fp"),
            s(F.when(p == 0, w), "fn"), s(F.when(p == 0, n - w), "tn"),
            s(F.when(p.isNull(), n), "n_unscored")]


def confusion(summary: DataFrame, by: list[str] | None = None) -> DataFrame:
    """tp, fp, fn, tn and n_unscored over all test pairs (optionally per group)."""
    return summary.groupBy(*(by or [])).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in CONFUSION])


def with_metrics(conf: DataFrame) -> DataFrame:
    """Accuracy, precision and recall from confusion counts; null for an empty denominator."""
    def ratio(num: Column, den: Column) -> Column:
        return F.try_divide(num.cast("double"), F.when(den > 0, den.cast("double")))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return (conf.withColumn("accuracy", ratio(tp + tn, tp + fp + fn + tn))
            .withColumn("precision", ratio(tp, tp + fp))
            .withColumn("recall", ratio(tp, tp + fn)))


def model_sql(body: str, lam: float = 1.0, threshold: float = 0.0, leak_free: bool = False,
              laplace: bool = False) -> str:
    """DuckDB statement of the model over explicit user x video pairs, ending with ``body``.

    It lists every negative and every test pair on purpose: an independent,
    brute-force statement of the compact computation above, for small tables.
    """
    from viewloom.operators.cleaning import CLEAN_USERS_SQL, CLEAN_VIDEOS_SQL
    pos_filter = "WHERE v.split = 'train'" if leak_free else ""
    prior_rows = ("(SELECT w.* FROM watch_events w JOIN vids v ON w.wh_video_id = v.video_id "
                  "WHERE v.split = 'train')" if leak_free else "watch_events")
    prior_n = ("(SELECT count(*) FROM vids WHERE split = 'train')" if leak_free
               else "(SELECT count(*) FROM clean_videos)")
    denom = "t.total + {lam} * dom.d".format(lam=lam) if laplace else "t.total"
    return f"""
WITH clean_users AS ({CLEAN_USERS_SQL}), clean_videos AS ({CLEAN_VIDEOS_SQL}),
split AS (
  SELECT video_id, CAST(epoch(posted_on) AS BIGINT) AS epoch,
    CASE WHEN epoch(posted_on) <= 1600000000 THEN 'train'
         WHEN epoch(posted_on) > 1600000000 THEN 'test' END AS split
  FROM clean_videos),
vids AS (SELECT v.*, s.split FROM clean_videos v JOIN split s ON v.video_id = s.video_id),
model_users AS (SELECT DISTINCT user_id FROM clean_users),
kept AS (SELECT DISTINCT wh_user_id AS user_id, wh_video_id AS video_id FROM watch_events),
pos AS (
  SELECT k.user_id, v.video_id, 1 AS label, v.country, v.duration_bucket, v.category,
    v.max_available_resolution
  FROM kept k JOIN vids v ON k.video_id = v.video_id {pos_filter}),
neg AS (
  SELECT u.user_id, v.video_id, 0 AS label, v.country, v.duration_bucket, v.category,
    v.max_available_resolution
  FROM model_users u CROSS JOIN (SELECT * FROM vids WHERE split = 'train') v
  WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.user_id = u.user_id AND k.video_id = v.video_id)),
train_pairs AS (SELECT * FROM pos UNION ALL SELECT * FROM neg),
long_pairs AS (
  UNPIVOT train_pairs ON country, duration_bucket, category, max_available_resolution
  INTO NAME feature VALUE value),
fvals AS (
  SELECT DISTINCT feature, value FROM (
    UNPIVOT (SELECT country, duration_bucket, category, max_available_resolution FROM clean_videos)
    ON COLUMNS(*) INTO NAME feature VALUE value) WHERE value IS NOT NULL),
grid AS (SELECT u.user_id, f.feature, f.value FROM model_users u CROSS JOIN fvals f),
dom AS (SELECT feature, count(*) AS d FROM fvals GROUP BY feature),
totals AS (SELECT user_id, label, count(*) AS total FROM train_pairs GROUP BY ALL),
cnts AS (SELECT user_id, label, feature, value, count(*) AS cnt FROM long_pairs GROUP BY ALL),
lik AS (
  SELECT g.user_id, t.label, g.feature, g.value,
    CASE WHEN coalesce(c.cnt, 0) + {lam} > 0
         THEN ln((coalesce(c.cnt, 0) + {lam}) / ({denom})) END AS log_p
  FROM grid g JOIN totals t ON g.user_id = t.user_id JOIN dom ON dom.feature = g.feature
  LEFT JOIN cnts c ON c.user_id = g.user_id AND c.label = t.label AND c.feature = g.feature
    AND c.value = g.value),
priors AS (
  SELECT wh_user_id AS user_id, count(*) AS count,
    count(*) / CAST({prior_n} AS DOUBLE) AS percent,
    ln(count(*) / CAST({prior_n} AS DOUBLE)) AS frac_watched,
    CASE WHEN count(*) / CAST({prior_n} AS DOUBLE) < 1
         THEN ln(1 - count(*) / CAST({prior_n} AS DOUBLE)) END AS frac_not
  FROM {prior_rows} GROUP BY wh_user_id),
test_pairs AS (
  SELECT u.user_id, v.video_id,
    CASE WHEN EXISTS (SELECT 1 FROM kept k WHERE k.user_id = u.user_id AND k.video_id = v.video_id)
         THEN 1 ELSE 0 END AS label,
    v.country, v.duration_bucket, v.category, v.max_available_resolution
  FROM model_users u CROSS JOIN (SELECT * FROM vids WHERE split = 'test') v),
test_long AS (
  UNPIVOT test_pairs ON country, duration_bucket, category, max_available_resolution
  INTO NAME feature VALUE value),
sc AS (
  SELECT t.user_id, t.video_id, any_value(t.label) AS label,
    coalesce(sum(l.log_p) FILTER (WHERE l.label = 1), 0) AS p_watch,
    coalesce(sum(l.log_p) FILTER (WHERE l.label = 0), 0) AS p_not
  FROM test_long t LEFT JOIN lik l
    ON l.user_id = t.user_id AND l.feature = t.feature AND l.value = t.value
  GROUP BY t.user_id, t.video_id),
scored AS (
  SELECT sc.*, p.count, p.percent, p.frac_watched, p.frac_not
  FROM sc JOIN priors p ON sc.user_id = p.user_id),
pred AS (
  SELECT *, p_watch + frac_watched AS pw, p_not + frac_not AS pn,
    CASE WHEN p_watch + frac_watched IS NULL OR p_not + frac_not IS NULL THEN NULL
         WHEN p_watch + frac_watched + {threshold} > p_not + frac_not THEN 1 ELSE 0 END AS pred
  FROM scored),
confusion AS (
  SELECT count(*) FILTER (WHERE pred = 1 AND label = 1) AS tp,
    count(*) FILTER (WHERE pred = 1 AND label = 0) AS fp,
    count(*) FILTER (WHERE pred = 0 AND label = 1) AS fn,
    count(*) FILTER (WHERE pred = 0 AND label = 0) AS tn,
    count(*) FILTER (WHERE pred IS NULL) AS n_unscored
  FROM pred),
metrics AS (
  SELECT *, CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
  FROM confusion),
lists AS (
  SELECT 'actual' AS list, video_id, count(*) FILTER (WHERE label = 1) AS viewers
  FROM pred GROUP BY video_id
  UNION ALL
  SELECT 'predicted', video_id, count(*) FILTER (WHERE pred = 1) FROM pred GROUP BY video_id),
trending AS (
  SELECT * FROM (
    SELECT list, video_id, viewers, rank() OVER (PARTITION BY list ORDER BY viewers DESC) AS rank
    FROM lists WHERE viewers > 0) WHERE rank <= 100),
overlap AS (
  SELECT count(*) FILTER (WHERE a AND p) / 100.0 AS overlap, count(*) FILTER (WHERE a) AS n_actual,
    count(*) FILTER (WHERE p) AS n_predicted
  FROM (SELECT video_id, bool_or(list = 'actual') AS a, bool_or(list = 'predicted') AS p
        FROM trending GROUP BY video_id)),
experiment AS (
  SELECT m.accuracy, m.precision, m.recall, o.overlap AS trending_overlap, o.n_actual,
    o.n_predicted, m.tp + m.fp + m.fn + m.tn AS n_scored, m.n_unscored
  FROM metrics m, overlap o)
{body}"""


# DuckDB statements stating what the model queries return.
NB_TEMPORAL_SPLIT_SQL = model_sql("SELECT * FROM split")
NB_FEATURE_GRID_SQL = model_sql("SELECT * FROM grid")
NB_PRIORS_SQL = model_sql("SELECT * FROM priors")
NB_TRAINING_COUNTS_SQL = model_sql("""
SELECT g.user_id, g.feature, g.value, coalesce(c1.cnt, 0) AS pos_cnt,
  coalesce(t1.total, 0) AS pos_total, coalesce(c0.cnt, 0) AS neg_cnt,
  coalesce(t0.total, 0) AS neg_total
FROM grid g
LEFT JOIN cnts c1 ON c1.user_id = g.user_id AND c1.label = 1 AND c1.feature = g.feature
  AND c1.value = g.value
LEFT JOIN cnts c0 ON c0.user_id = g.user_id AND c0.label = 0 AND c0.feature = g.feature
  AND c0.value = g.value
LEFT JOIN totals t1 ON t1.user_id = g.user_id AND t1.label = 1
LEFT JOIN totals t0 ON t0.user_id = g.user_id AND t0.label = 0""")
NB_LIKELIHOODS_SQL = model_sql("SELECT * FROM lik")
NB_LAPLACE_SQL = model_sql("SELECT * FROM lik", laplace=True)
EVAL_CONFUSION_SQL = model_sql("SELECT * FROM confusion")
EVAL_METRICS_SQL = model_sql("SELECT accuracy, precision, recall FROM metrics")
TRENDING_VIDEOS_SQL = model_sql("SELECT * FROM trending")
EVAL_TRENDING_OVERLAP_SQL = model_sql("SELECT * FROM overlap")
NB_EXPERIMENT_SQL = model_sql("SELECT * FROM experiment")
NB_LEAK_FREE_SQL = model_sql("SELECT * FROM experiment", leak_free=True)
WATCH_RECOMMENDATIONS_SQL = model_sql("""
SELECT user_id, rank, video_id, title, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, video_id) AS rank FROM (
    SELECT user_id, video_id, round(p_watch - p_not, 6) AS score FROM scored WHERE label = 0))
JOIN clean_videos USING (video_id) WHERE rank <= 10""")
NB_PARAM_GRID_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({model_sql(f'SELECT 1.0 AS keep_fraction, {lam} AS lambda, * FROM experiment', lam=lam)})"
    for lam in (0.0, 1.0, 2.0))
NB_THRESHOLD_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({model_sql(f'SELECT {t} AS threshold, tp, fp, fn, tn, n_unscored, accuracy, precision, recall FROM metrics', threshold=t)})"
    for t in (0.0, 0.1))
