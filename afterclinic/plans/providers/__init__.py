"""The provider roster and identity resolution across provider records and user accounts."""
