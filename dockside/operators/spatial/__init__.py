"""Exact spatial searches on the sphere that avoid cross joins and do not require either side to fit in memory."""
