"""Batch jobs for the online judge's log of practice, contest and solution events."""
