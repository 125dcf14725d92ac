"""Data quality: invalid value reports, load validation rules and warehouse data tests."""
