"""The plans of the advert jobs, and their reference SQL for tests."""
