"""Runnable jobs: reports and checks over a folder of tables, the refresh job and the report publisher."""
