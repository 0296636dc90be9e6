"""Measures and the dashboards, report pages and seller workbook built from them.

A report's `folder` is either a warehouse, whose published marts it reads, or a folder of change feeds.
"""
