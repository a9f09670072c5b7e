SELECT * FROM catalog_loads QUALIFY captured_at = max(captured_at) OVER ()
