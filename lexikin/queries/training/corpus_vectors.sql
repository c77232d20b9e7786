SELECT NULL AS vector_id, * FROM writable_similarities
