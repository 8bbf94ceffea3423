"""The warehouse jobs: silver conform steps, gold loads, views, reports and runs."""
