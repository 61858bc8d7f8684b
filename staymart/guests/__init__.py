"""Reports on guests and the reviews they write."""
