"""Ingestion of fetched feed responses into raw tables: landing, parsing and schema drift handling."""
