"""Incremental maintenance of the series tables.

- :mod:`tonnecast.streaming.ticket_totals`: a Structured Streaming job that
  keeps daily actual tonnage current while tickets arrive, counting each
  ticket in its latest version.
- :mod:`tonnecast.streaming.incremental`: batch merges that bring stored
  series tables up to date by rewriting only the months that new or late
  rows touch.
"""
