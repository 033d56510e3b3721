"""Reusable table operators the jobs are composed from."""
