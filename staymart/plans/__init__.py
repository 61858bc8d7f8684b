"""Multi-stage pipelines that ingest landed files, then publish, register and analyse the resulting tables."""
