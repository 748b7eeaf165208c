"""Every report by name, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import alerts, consumers, landing, lateness, monitoring, publishing, quality, receipts, repartitioning, windowed_totals
from eventide.streaming import corrections, live, monitor, resume, topics
from eventide.streaming import jobs as streaming

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "read_records": quality.read_records,
    "quarantine_records": quality.quarantine_records,
    "accepted_messages": quality.accepted_messages,
    "reject_reason_counts": quality.reject_reason_counts,
    "key_type_mismatches": quality.key_type_mismatches,
    "type_registry_totals": quality.type_registry_totals,
    "unregistered_record_keys": quality.unregistered_record_keys,
    "redelivered_records": quality.redelivered_records,
    "windowed_totals_job": windowed_totals.windowed_totals_job,
    "hourly_final_totals": windowed_totals.hourly_final_totals,
    "generator_hourly_totals": windowed_totals.generator_hourly_totals,
    "decimal_window_totals": windowed_totals.decimal_window_totals,
    "float32_window_totals": windowed_totals.float32_window_totals,
    "open_window_totals": windowed_totals.open_window_totals,
    "windowed_sum": windowed_totals.windowed_sum,
    "sum_by_key": windowed_totals.sum_by_key,
    "drop_late_records": windowed_totals.drop_late_records,
    "running_window_totals": windowed_totals.running_window_totals,
    "final_result_lines": windowed_totals.final_result_lines,
    "publish_window_totals": windowed_totals.publish_window_totals,
    "hot_key_window_share": windowed_totals.hot_key_window_share,
    "grace_period_totals": windowed_totals.grace_period_totals,
    "late_record_audit": lateness.late_record_audit,
    "dropped_late_totals": lateness.dropped_late_totals,
    "out_of_order_records": lateness.out_of_order_records,
    "record_disposition": lateness.record_disposition,
    "partition_stream_time": lateness.partition_stream_time,
    "stream_time_jumps": lateness.stream_time_jumps,
    "producer_lateness": lateness.producer_lateness,
    "totals_rollup_job": monitoring.totals_rollup_job,
    "retry_corrections": monitoring.retry_corrections,
    "grace_tradeoff": monitoring.grace_tradeoff,
    "producer_sessions": monitoring.producer_sessions,
    "unusual_totals": alerts.unusual_totals,
    "payload_drift_report": alerts.payload_drift_report,
    "withdraw_producer_job": alerts.withdraw_producer_job,
    "consumer_lag": consumers.consumer_lag,
    "partition_commit_lag": consumers.partition_commit_lag,
    "offset_resets": consumers.offset_resets,
    "resume_from_commits": consumers.resume_from_commits,
    "encode_envelope_json": publishing.encode_envelope_json,
    "publish_outbox_job": publishing.publish_outbox_job,
    "outbox_end_to_end_totals": publishing.outbox_end_to_end_totals,
    "generate_messages": publishing.generate_messages_table,
    "generate_and_publish": publishing.generate_and_publish,
    "synthetic_end_to_end_totals": publishing.synthetic_end_to_end_totals,
    "typed_message_table_job": landing.typed_message_table_job,
    "readmit_new_types_job": landing.readmit_new_types_job,
    "topic_totals_job": topics.topic_totals_job,
    "streaming_windowed_totals": streaming.streaming_windowed_totals,
    "streaming_result_lines": streaming.streaming_result_lines,
    "upsert_running_totals": streaming.upsert_running_totals,
    "streaming_quarantine": streaming.streaming_quarantine,
    "streaming_publish_outbox": streaming.streaming_publish_outbox,
    "micro_batch_lateness_totals": streaming.micro_batch_lateness_totals,
    "held_window_totals": streaming.held_window_totals,
    "stream_batch_report": monitor.stream_batch_report,
    "resume_totals_job": resume.resume_totals_job,
    "late_corrections_job": corrections.late_corrections_job,
    "live_demo_job": live.live_demo_job,
    "publish_with_receipts_job": receipts.publish_with_receipts_job,
    "repartition_log_job": repartitioning.repartition_log_job,
}
