"""Incremental ingestion of arriving files into stage tables with Structured Streaming."""

from tessera.streaming.ingest import ingest_files, patient_records_stream_stage
from tessera.streaming.prices import follow_prices, house_latest_price_stream, read_prices

__all__ = ["follow_prices", "house_latest_price_stream", "ingest_files", "patient_records_stream_stage", "read_prices"]
