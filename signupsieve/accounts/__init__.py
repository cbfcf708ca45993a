"""Analyses of account activity after sign-up and of email handle similarity."""
