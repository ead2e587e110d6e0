"""Expected output schema for each query."""

RESULT_COLUMNS = {
    "action_cookie_join": """topic string, partition_id bigint, msg_offset bigint, user_id bigint, bucket int,
        event string, action_ms bigint, day date, hour int, cookie_ms bigint, cookies string, modified_cookies string,
        cookie_records bigint""",
    "ad_ingest_task_metrics": """table_name string, writes bigint, payload_bytes bigint, files bigint,
        files_found bigint, tasks bigint, min_run_s double, mean_run_s double, max_run_s double, mean_wait_s double,
        skew double, events_read bigint, skipped_old bigint, quarantined bigint""",
    "ad_log_decode": """topic string, partition_id bigint, msg_offset bigint, event string, log_format_number int,
        request_id string, user_id bigint, ip string, server_ms bigint, placement_version_id string,
        ad_instance_id string, url string, user_agent string, cookies string, modified_cookies string,
        is_tester boolean""",
    "ad_log_ingest_run": """folder string, bucket int, table_name string, records bigint, payload_bytes bigint,
        first_event_ms bigint, last_event_ms bigint""",
    "ad_record_routing": """topic string, partition_id bigint, msg_offset bigint, table_name string, bucket int,
        output_ms bigint""",
    "approx_arrival_delay_quantiles": "topic string, percentile int, messages bigint, delay_ms bigint",
    "approx_daily_distinct_events": "topic string, period string, records bigint, distinct_estimate bigint",
    "approx_hot_message_keys": "topic string, key_hex string, keyed_messages bigint, count_estimate bigint",
    "audit_counts": """topic string, server string, service string, bucket_ms bigint, event_count bigint,
        first_event_ms bigint, last_event_ms bigint""",
    "audit_counts_publish": """run_name string, topic string, server string, service string, bucket_ms bigint,
        event_count bigint, granularity_ms bigint, tier string""",
    "audit_reconciliation": "folder string, counted bigint, stored bigint, verdict string",
    "audit_topic_summary": """run_name string, topic string, entries bigint, event_count bigint, error_count bigint,
        start_ms bigint, end_ms bigint, first_event_ms bigint, last_event_ms bigint, sources bigint""",
    "audited_ingest_run": """topic string, landed bigint, audit_events bigint, event_count bigint,
        first_bucket_ms bigint, last_bucket_ms bigint, error_count bigint, corrupt bigint, undecodable bigint""",
    "avro_file_sink": """topic string, day date, records bigint, distinct_guids bigint, attr_count bigint,
        field_names string, codec string""",
    "avro_ingest_run": """folder string, event_ms bigint, guid string, page string, duration_ms bigint, locale string,
        reading double""",
    "avro_json_decode": """topic string, partition_id bigint, msg_offset bigint, valid boolean, id bigint, name string,
        note string, attrs array<string>""",
    "avro_json_ingest_run": "folder string, event_ms bigint, id bigint, name string, note string, attr_count int",
    "avro_schema_evolution": """topic string, partition_id bigint, msg_offset bigint, valid boolean, shipment_id bigint,
        recipient string, status string, measure_long bigint, measure_double double, measure_text string,
        destination_type string, city string, stops array<string>, extras array<string>""",
    "bulk_load_existing_topic": """partition_id bigint, msg_offset bigint, loaded boolean, payload binary,
        checksum bigint""",
    "catch_up_by_pull_hours": """topic string, partition_id bigint, run_no bigint, window_start_ms bigint,
        first_offset bigint, next_offset bigint, messages_read bigint, landed bigint""",
    "catch_up_by_row_cap": """topic string, partition_id bigint, run_no bigint, first_offset bigint, next_offset bigint,
        messages_read bigint, payload_bytes bigint, hit_corrupt boolean""",
    "checksum_stop_scan": """topic string, partition_id bigint, first_corrupt_offset bigint, accepted bigint,
        next_offset bigint, deferred bigint, corrupt bigint""",
    "compaction_file_sizing": """topic string, day date, input_files bigint, input_bytes bigint, output_files int,
        overridden boolean""",
    "compaction_plan": """topic string, day date, source_files bigint, source_modified_ms bigint,
        daily_modified_ms bigint, action string""",
    "compaction_restart_after_crash": "topic string, day date, rebuilt boolean, records bigint, distinct_guids bigint",
    "custom_decoder_ingest": """topic string, day date, records bigint, users bigint, first_event_ms bigint,
        last_event_ms bigint""",
    "custom_key_compaction": """folder string, records_in bigint, records_out bigint, repeated_keys bigint,
        removed bigint""",
    "custom_rule_routing": "event_id bigint, table_name string, bucket int",
    "daily_compaction_run": """topic string, day date, action string, records_in bigint, records_out bigint,
        repeated_keys bigint""",
    "daily_key_index": """topic string, guid string, waiting bigint, held bigint, held_days array<string>,
        candidate_days int""",
    "daily_retention_dry_run": """folder string, folder_level string, retention_days int, files bigint,
        total_bytes bigint""",
    "daily_retention_run": """topic string, layer string, day date, deleted boolean, records_before bigint,
        records_after bigint""",
    "delimited_text_sink": "topic string, line string",
    "error_file_report": """run_name string, topic string, error_class string, errors bigint, messages bigint,
        partitions bigint, example_text string""",
    "file_name_audit": """file_path string, leader_id bigint, partition_id bigint, named_records bigint,
        next_offset bigint, records bigint, verdict string""",
    "first_decode_errors": "topic string, partition_id bigint, msg_offset bigint, error_no int, suppressed bigint",
    "first_ingest_run": """topic string, partition_id bigint, start_offset bigint, next_offset bigint, landed bigint,
        undecodable bigint, corrupt bigint, unread bigint""",
    "framed_avro_decode": """topic string, partition_id bigint, msg_offset bigint, schema_id string, member_id bigint,
        guid string, entity_kind string, entity_id string, page string, tags array<string>, attrs array<string>,
        duration_ms bigint, locale string, name string, reading double""",
    "framed_avro_encode": "file_path string, schema_id string, payload binary",
    "hour_readiness_report": """folder string, consumed bigint, pending bigint, pending_partitions bigint,
        last_pending_ms bigint, ready boolean""",
    "hourly_deletion_loss_check": "topic string, day date, guid string, copies bigint, first_file string, due boolean",
    "hourly_retention_dry_run": """topic string, day date, forced boolean, has_daily boolean, action string,
        files bigint, total_bytes bigint""",
    "hourly_retention_run": "topic string, day date, action string, records_before bigint, records_after bigint",
    "ingest_compact_expire_cycle": "topic string, layer string, day date, records bigint, distinct_guids bigint",
    "ingest_restart_after_crash": """topic string, partition_id bigint, records bigint, distinct_offsets bigint,
        quarantined bigint, next_offset bigint, added_by_third_run bigint""",
    "ingest_run_manifest": """folder string, bucket int, topic string, partition_id bigint, files bigint,
        records bigint, next_offset bigint, records_found bigint""",
    "json_event_time_decode": "topic string, partition_id bigint, msg_offset bigint, outcome string, event_ms bigint",
    "json_ingest_run": "folder string, event_ms bigint, record_text string",
    "json_line_export": """topic string, layer string, guid string, event_ms bigint, page string, entity_kind string,
        tags array<string>, attr_count int""",
    "json_time_pattern_ingest": """topic string, partition_id bigint, msg_offset bigint, folder string, event_ms bigint,
        stated boolean""",
    "keyless_compaction_run": """topic string, day date, source_files bigint, records bigint, distinct_guids bigint,
        first_event_ms bigint, last_event_ms bigint, files_out int""",
    "late_arrival_merge": """topic string, day date, guid string, outcome string, late_copies bigint, event_ms bigint,
        duration_ms bigint""",
    "log_file_bulk_load": "partition_id bigint, msg_offset bigint, payload_text string, checksum bigint",
    "log_offset_index": """topic string, partition_id bigint, slice_no int, start_offset bigint, end_offset bigint,
        segments bigint, new_segments bigint, messages bigint, payload_bytes bigint""",
    "merged_layer_view": "topic string, day date, from_daily bigint, from_hourly bigint, events bigint, members bigint",
    "message_quarantine": """topic string, partition_id bigint, msg_offset bigint, reason string, payload_bytes bigint,
        detail string""",
    "mixed_version_compaction": """topic string, day date, shipment_id bigint, copies bigint, recipient string,
        status string, measure_long bigint, measure_double double, measure_text string, destination_type string,
        city string, zip string, slot bigint, destination_text string, stops array<string>, stop_minutes array<bigint>,
        extras array<string>""",
    "nested_key_dedup": """topic string, day date, has_header boolean, member_id bigint, event_ms bigint,
        has_entity boolean, entity_kind string, copies bigint, guid string, page string, duration_ms bigint""",
    "newest_schema_per_day": """topic string, day date, newest_file string, schema_id string, versions int,
        records bigint, records_to_convert bigint""",
    "offset_commit_merge": "topic string, partition_id bigint, old_offset bigint, next_offset bigint, origin string",
    "offset_plan": """topic string, partition_id bigint, earliest bigint, latest bigint, start_offset bigint,
        end_offset bigint, reset string""",
    "old_record_skip": """topic string, partition_id bigint, kept bigint, skipped_old bigint, skipped_late bigint,
        oldest_kept_ms bigint, next_offset bigint""",
    "open_file_capped_pull": """topic string, partition_id bigint, file_limit int, messages_read bigint, files bigint,
        next_offset bigint""",
    "output_file_manifest": """topic string, partition_id bigint, leader_id bigint, table_name string, hour_ms bigint,
        bucket int, records bigint, next_offset bigint, file_path string""",
    "output_schema_conversion": """file_path string, target_schema_id string, guid string, page string,
        entity_kind string, tags array<string>, duration_ms bigint, locale string""",
    "partition_offset_bounds": """topic string, partition_id bigint, earliest bigint, latest bigint, leader_id bigint,
        messages bigint, payload_bytes bigint""",
    "per_topic_key_compaction": """topic string, day date, outcome string, records_in bigint, records_out bigint,
        repeated_keys bigint""",
    "per_topic_partitioning": "topic string, bucket_ms bigint, folder string, records bigint",
    "planned_range_scan": """topic string, partition_id bigint, msg_offset bigint, begin_offset bigint,
        next_offset bigint, payload_bytes bigint""",
    "pull_hours_window": """topic string, partition_id bigint, window_start_ms bigint, messages_read bigint,
        landed bigint, next_offset bigint, unread bigint""",
    "quarantine_replay": """topic string, partition_id bigint, msg_offset bigint, reports bigint, last_run string,
        outcome string, folder string""",
    "recursive_data_scan": """topic string, layer string, day date, records bigint, with_locale bigint,
        first_event_ms bigint, last_event_ms bigint""",
    "repeated_upkeep_run": """topic string, day date, folder string, builds int, first_retention string,
        source_records bigint, daily_records bigint, distinct_guids bigint""",
    "resent_message_report": """topic string, partition_id bigint, msg_offset bigint, first_offset bigint,
        copy_no bigint, gap_ms bigint""",
    "resume_offsets": """topic string, partition_id bigint, resume_offset bigint, consumed bigint, waiting bigint,
        expired_offsets bigint""",
    "backfill_day_moves": "folder string, records_before bigint, retracted bigint, records_after bigint",
    "rewind_backfill": "folder string, records_before bigint, records_after bigint, moved_in bigint",
    "routed_audit_counts": """topic string, bucket_ms bigint, writes bigint, messages bigint, tables_written int,
        error_writes bigint, bot_writes bigint""",
    "run_counters": """topic string, events_read bigint, bytes_read bigint, corrupt bigint, undecodable bigint,
        skipped_old bigint, landed bigint""",
    "run_history_cleanup": "quota bigint, run_name string, entries bigint, removed boolean",
    "run_timing_report": """run_name string, tasks bigint, min_run_s double, mean_run_s double, max_run_s double,
        skew double, min_wait_s double, mean_wait_s double, max_wait_s double, request_share double,
        decode_share double, output_share double, other_share double, mb_read bigint""",
    "schema_registration": """topic string, content_id string, registrations bigint, first_seq bigint, last_seq bigint,
        is_latest boolean, schema_text string""",
    "schema_version_usage": """topic string, schema_id string, messages bigint, last_seen_ms bigint, latest_id string,
        standing string""",
    "sequence_file_sink": "topic string, event_ms bigint, record_text string",
    "source_stamping": """topic string, partition_id bigint, msg_offset bigint, event_ms bigint, time_origin string,
        server string, service string""",
    "storage_usage": "folder string, depth int, files bigint, total_bytes bigint, small_files bigint, newest_ms bigint",
    "stream_ad_log_ingest": "folder string, table_name string, records bigint, buckets int, payload_bytes bigint",
    "stream_audit_counts": "topic string, server string, service string, bucket_ms bigint, event_count bigint",
    "stream_audit_window_close": """topic string, server string, service string, bucket_ms bigint, closed boolean,
        messages bigint, ahead bigint, pending bigint, published bigint, late bigint""",
    "stream_compaction_trigger": "topic string, day date, action string, hourly_files bigint, newest_hourly_ms bigint",
    "stream_count_file_merge": """topic string, server string, service string, bucket_ms bigint, event_count bigint,
        first_run string, last_run string""",
    "stream_daily_upsert": "topic string, day date, guid string, event_ms bigint, page string",
    "stream_offset_progress": """topic string, partition_id bigint, next_offset bigint, messages bigint,
        last_appended_ms bigint, lag_messages bigint""",
    "stream_topic_landing": """folder string, records bigint, distinct_messages bigint, first_event_ms bigint,
        last_event_ms bigint""",
    "tab_separated_decode": """topic string, partition_id bigint, msg_offset bigint, event_group string, bucket int,
        line string""",
    "task_time_model": "task_id bigint, trained boolean, actual_ms bigint, predicted_ms double",
    "time_boxed_pull": """topic string, partition_id bigint, run_no int, start_offset bigint, end_offset bigint,
        messages_read bigint, landed bigint, next_offset bigint, offsets_left bigint""",
    "time_format_preflight": """topic string, candidate int, well_formed boolean, messages bigint, usable bigint,
        first_ms bigint, last_ms bigint, timely bigint, best boolean""",
    "timed_ingest_run": """run_no int, events_read bigint, bytes_read bigint, tasks bigint, min_run_s double,
        mean_run_s double, max_run_s double, setup_s double, plan_s double, work_s double, commit_s double,
        total_s double""",
    "topic_backlog_ranking": """topic string, pending_offsets bigint, pending_messages bigint, pending_bytes bigint,
        oldest_pending_ms bigint, largest_partition bigint, backlog_rank int""",
    "topic_discovery": "topic string, partitions bigint, messages bigint, verdict string",
    "user_bucketed_tables": """table_name string, bucket int, records bigint, users bigint, top_user_id bigint,
        top_user_records bigint""",
    "versioned_store_upkeep": """reading string, topic string, layer string, day date, version int, records bigint,
        distinct_guids bigint""",
    "volume_drop_alerts": "topic string, hour_ms bigint, actual bigint, expected double, alert boolean",
    "zoned_time_buckets": "topic string, width_minutes int, local_start string, bucket_ms bigint, records bigint",
}
