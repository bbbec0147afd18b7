"""Runtime settings, read from the Spark configuration so ``--conf`` can set them for any job."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import SparkSession

RUN_TIME = "spark.wattlake.runTime"
WEBHOOK_SECRET = "spark.wattlake.webhook.secret"
RETIRED_SECRETS = "spark.wattlake.webhook.retiredSecrets"
SKIP_VERIFICATION = "spark.wattlake.webhook.skipVerification"
MAX_BYTES_PER_BATCH = "spark.wattlake.stream.maxBytesPerBatch"
TRIGGER_INTERVAL = "spark.wattlake.stream.triggerInterval"
MERGE_BUCKETS = "spark.wattlake.merge.buckets"

# Fallback environment variables for config keys that are not set on the session.
VARIABLES = {
    RUN_TIME: "WATTLAKE_RUN_TIME",
    WEBHOOK_SECRET: "WATTLAKE_WEBHOOK_SECRET",
    RETIRED_SECRETS: "WATTLAKE_RETIRED_SECRETS",
}


@dataclass(frozen=True)
class Settings:
    """Run configuration, excluding the input and output directories.

    Attributes:
        run_time: Logical run timestamp, as naive UTC; defaults to the current time. Audit columns,
            ages and lookback windows all use it, so rerunning with the same value produces the
            same tables.
        webhook_secret: Signing secret used to verify ticket webhooks, if configured.
        retired_secrets: Previous signing secrets, configured as a whitespace-separated list.
        skip_verification: Whether to accept webhooks without verifying their signatures.
        max_bytes_per_batch: Maximum input bytes per micro-batch. At least one file is always read.
        trigger_interval: Streaming trigger interval, such as ``"15 minutes"``. If unset, the
            stream processes all available input and then stops.
        merge_buckets: Number of buckets per day in a new incremental table. A late-arriving row
            rebuilds one date/bucket partition, so large tables should use more buckets.
        accepts_retired_secrets: Whether retired secrets are also accepted, as during a replay.
    """

    run_time: datetime
    webhook_secret: str | None = field(repr=False)
    retired_secrets: tuple[str, ...] = field(repr=False)
    skip_verification: bool
    max_bytes_per_batch: int
    trigger_interval: str | None
    merge_buckets: int
    accepts_retired_secrets: bool = False

    @classmethod
    def of(cls, spark: SparkSession) -> Settings:
        """Load settings from the session config, falling back to environment variables."""
        conf = {
            key: spark.conf.get(key, os.environ.get(name))
            for key, name in VARIABLES.items()
        }
        now = datetime.now(UTC).replace(microsecond=0)
        run_time = datetime.fromisoformat(conf[RUN_TIME]) if conf[RUN_TIME] else now
        if run_time.tzinfo:
            run_time = run_time.astimezone(UTC).replace(tzinfo=None)
        return cls(
            run_time=run_time,
            webhook_secret=conf[WEBHOOK_SECRET],
            retired_secrets=tuple((conf[RETIRED_SECRETS] or "").split()),
            skip_verification=spark.conf.get(SKIP_VERIFICATION, "false").lower()
            == "true",
            max_bytes_per_batch=int(
                spark.conf.get(MAX_BYTES_PER_BATCH, str(8 * 2**30))
            ),
            trigger_interval=spark.conf.get(TRIGGER_INTERVAL, None),
            merge_buckets=int(spark.conf.get(MERGE_BUCKETS, "4")),
        )

    def signing_secrets(self) -> tuple[str, ...]:
        """Return the secrets accepted for signature verification. There is no default secret."""
        if not self.webhook_secret:
            raise ValueError(
                f"the webhook secret is empty; set {WEBHOOK_SECRET}, or ask to skip verification"
            )
        return self.webhook_secret, *(
            self.retired_secrets if self.accepts_retired_secrets else ()
        )
