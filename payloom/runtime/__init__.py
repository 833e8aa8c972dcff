"""What every job needs from its surroundings: the session, the file system and the shared folder."""
