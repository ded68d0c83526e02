"""Where the test tables lie: the folder TEST_DATA_DIR names."""

import os


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
