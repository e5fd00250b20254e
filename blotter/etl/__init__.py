"""The extract, transform and load stages, with their run log and retries."""
