"""Generic DataFrame operators that are independent of the sign-up schema."""
