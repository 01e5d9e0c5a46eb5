"""Lightweight queries for inspecting tables between loads: row-level drill-downs and cleansing previews."""
