"""Streaming jobs. They are called like batch jobs and return their output table when they stop.

Rerunning a job with the same ``output_dir`` resumes from the checkpoint stored there, so each job
needs its own ``output_dir``. Jobs that resolve prediction outcomes take a ``WatermarkPolicy`` and
finalize all pending state at the end of a run, unless the policy sets ``more_to_come``.
"""

from modelyard.streaming.feed import (
    stream_feed_drift,
    stream_feed_score,
    stream_feed_upsert,
    stream_housing_refit,
)
from modelyard.streaming.lifecycle import model_lifecycle_loop
from modelyard.streaming.monitors import (
    stream_accuracy_monitor,
    stream_feature_stats,
    stream_request_health,
    stream_run_leaderboard,
)
from modelyard.streaming.outcomes import (
    stream_label_or_expire,
    stream_regression_monitor,
)
from modelyard.streaming.samples import stream_split
from modelyard.streaming.serving import (
    serve_request_logs,
    stream_score_current_version,
    stream_serve_within_horizon,
    wine_release_and_serve,
    wine_serve_stream,
)

__all__ = [
    "model_lifecycle_loop",
    "serve_request_logs",
    "stream_accuracy_monitor",
    "stream_feature_stats",
    "stream_feed_drift",
    "stream_feed_score",
    "stream_feed_upsert",
    "stream_housing_refit",
    "stream_label_or_expire",
    "stream_regression_monitor",
    "stream_request_health",
    "stream_run_leaderboard",
    "stream_score_current_version",
    "stream_serve_within_horizon",
    "stream_split",
    "wine_release_and_serve",
    "wine_serve_stream",
]
