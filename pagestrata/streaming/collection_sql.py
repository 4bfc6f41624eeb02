"""DuckDB reference query for the streaming feature store after all documents have arrived."""

from pagestrata.plans.shared_sql import LATEST_DOCUMENTS, DOCUMENT_COLUMNS_SQL

STREAM_UPSERT_DOCUMENTS = f"""
WITH {LATEST_DOCUMENTS}
SELECT {DOCUMENT_COLUMNS_SQL}, store_id, doc_seq
FROM last_documents LEFT JOIN (SELECT url_hash, store_id FROM feature_store) USING (url_hash)
UNION ALL
SELECT {DOCUMENT_COLUMNS_SQL}, store_id, NULL FROM feature_store ANTI JOIN last_documents USING (url_hash)
"""
