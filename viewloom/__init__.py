"""viewloom: Spark-native analytics for a video-viewing service.

The library cleans raw user and video exports, enriches the watch history,
runs the viewing reports, synthesizes watch histories from affinity scores,
and trains and evaluates a per-user Naive Bayes watch model.  Every public
function takes and returns DataFrames; only the jobs in ``viewloom.plans`` and
``viewloom.streaming`` run actions or write files.
"""

__version__ = "0.1.0"
