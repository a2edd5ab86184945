"""End-to-end jobs: ingestion, Silver processing, warehouse loads, the mart and daily orchestration."""
