"""Writers: message topics, the stored result table and notification outboxes."""
