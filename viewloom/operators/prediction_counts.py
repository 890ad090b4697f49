"""The array part of the watch model: a task counts what its users watched and scores them against all test profiles."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# This runs in tasks and travels with its code, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# A watched video's code: the number of its profile times CODES, plus TRAIN or TEST, plus KEPT if the model learns from it.
CODES, KEPT, TRAIN, TEST = 8, 4, 1, 2


def prediction_counter(places: np.ndarray, n_values: int, thresholds: list[float], test_places: np.ndarray) -> Callable:
    """A function for ``mapInArrow`` that applies ``count_predictions``.

    ``places`` has a column per profile with the places of its values among the
    ``n_values`` likelihoods of a user, and ``test_places`` tells for each catalog profile
    which of these columns it is.
    """
    return lambda batches: count_predictions(batches, places, n_values, thresholds, test_places)


def _row_of_items(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())


def value_counter(places: np.ndarray, n_values: int) -> Callable:
    """A function for ``mapInArrow`` that applies ``count_values``; ``places`` as for ``prediction_counter``."""
    return lambda batches: count_values(batches, places, n_values)


def count_values(batches: Iterator[pa.RecordBatch], places: np.ndarray, n_values: int,
                 users_at_once: int = 1024) -> Iterator[pa.RecordBatch]:
    """Count for each user how many watched videos have each catalog value: of all kept, and of those for training.

    The profiles of watched test videos are listed, as they only matter for the evaluation.
    """
    def counts(user: np.ndarray, profile: np.ndarray, n_users: int) -> tuple[pa.Array, pa.Array]:
        at = user * (n_values + 1) + places[:, profile]
        by_value = np.bincount(at.ravel(), minlength=n_users * (n_values + 1)).reshape(n_users, n_values + 1)[:, :n_values]
        ends = np.arange(n_users + 1, dtype=np.int32) * n_values
        return pa.array(np.bincount(user, minlength=n_users)), \
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(by_value.astype(np.int32).ravel()))

    for batch in batches:
        for start in range(0, batch.num_rows, users_at_once):
            part = batch.slice(start, users_at_once)
            user, code = _row_of_items(part["codes"]), part["codes"].flatten().to_numpy()
            kept, profile, split = code & KEPT > 0, code // CODES, code & (TRAIN | TEST)
            train, test = kept & (split == TRAIN), split == TEST
            total, by_value = counts(user[kept], profile[kept], part.num_rows)
            train_total, train_by_value = counts(user[train], profile[train], part.num_rows)
            ends = np.concatenate([[0], np.cumsum(np.bincount(user[test], minlength=part.num_rows))])
            seen_test = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(profile[test], pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [part["user_id"], pc.fill_null(part["views"], 0), total, train_total, by_value, train_by_value, seen_test],
                names=["user_id", "views", "pos_total", "kept_train_total", "pos_cnt", "kept_train_cnt", "seen_test"])


def count_predictions(batches: Iterator[pa.RecordBatch], places: np.ndarray, n_values: int, thresholds: list[float],
                      test_places: np.ndarray, users_at_once: int = 256, profiles_at_once: int = 256) -> Iterator[pa.RecordBatch]:
    """Score users against all profiles; count users and watched videos by threshold, prediction and profile."""
    n = places.shape[1]
    # Predictions are 0, 1 and, for users without a complete prior, none.
    users, watched = np.zeros((2, len(thresholds), 3, n), dtype=np.int64)

    def total(likelihoods: np.ndarray, prior: np.ndarray, *at) -> np.ndarray:
        first, *others = (likelihoods[(p, *at)] for p in places_of)
        for other in others:
            first += other
        return first + prior

    for batch in batches:
        for start in range(0, batch.num_rows, users_at_once):
            part = batch.slice(start, users_at_once)
            complete = pc.and_(part["frac_watched"].is_valid(), part["frac_not"].is_valid())
            users[:, 2] += part.num_rows - complete.true_count
            part = part.filter(complete)
            if not part.num_rows or not n:
                continue
            watch, rest = np.zeros((2, n_values + 1, part.num_rows))
            for likelihoods, name in ((watch, "p_watch"), (rest, "p_not")):
                likelihoods[:n_values] = part[name].flatten().to_numpy().reshape(part.num_rows, n_values).T
            prior_watch, prior_not = part["frac_watched"].to_numpy(), part["frac_not"].to_numpy()
            for low in range(0, n, profiles_at_once):
                places_of = places[:, low:low + profiles_at_once]
                pw, pn = total(watch, prior_watch), total(rest, prior_not)
                for t, threshold in enumerate(thresholds):
                    ones = np.count_nonzero(pw + threshold > pn, axis=1)
                    users[t, 1, low:low + profiles_at_once] += ones
                    users[t, 0, low:low + profiles_at_once] += part.num_rows - ones
            of_user, profile = _row_of_items(part["seen_test"]), test_places[part["seen_test"].flatten().to_numpy()]
            places_of = places[:, profile]
            pw, pn = total(watch, prior_watch[of_user], of_user), total(rest, prior_not[of_user], of_user)
            for t, threshold in enumerate(thresholds):
                np.add.at(watched[t], ((pw + threshold > pn).astype(np.int64), profile), 1)
    t, pred, profile = np.nonzero(users)
    yield pa.RecordBatch.from_arrays([
        pa.array(np.array(thresholds)[t]), pa.array((profile + 1).astype(np.int32)), pa.array(pred.astype(np.int32), mask=pred == 2),
        pa.array(users[t, pred, profile]), pa.array(watched[t, pred, profile])],
        names=["threshold", "profile_id", "pred", "users", "watched"])
